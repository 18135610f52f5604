"""Column expressions: strength bands, keyed split and the request/reply codecs."""

from fitserve.functions.bands import BELOW_LOWEST_BAND, STRENGTH_BANDS, band, band_names
from fitserve.functions.requests import encode_request, parse_request, record_key, request_schema
from fitserve.functions.split import TEST, TRAIN, is_train, side, split_bucket

__all__ = [
    "BELOW_LOWEST_BAND", "STRENGTH_BANDS", "band", "band_names",
    "encode_request", "parse_request", "record_key", "request_schema",
    
    "TEST", "TRAIN", "is_train", "side", "split_bucket",
]
