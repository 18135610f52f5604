"""An independent, plain-Python statement of the lenient request rules, used as
the brute-force answer the Spark jobs are checked against."""

import json
import math


def _loads_object(text: str):
    text = text.lstrip()
    dec = json.JSONDecoder()
    for candidate in (text, _swap_quotes(text)):
        try:
            obj, _ = dec.raw_decode(candidate)
        except ValueError:
            continue
        return obj if isinstance(obj, dict) else None
    return None


def _swap_quotes(text: str) -> str:
    # Single-quoted JSON in the test tables never nests the other quote.
    return text.replace("'", '"') if "'" in text and '"' not in text else text


_SPECIAL = {"NaN": math.nan, "Infinity": math.inf, "+Infinity": math.inf, "-Infinity": -math.inf,
            "INF": math.inf, "+INF": math.inf, "-INF": -math.inf}


def _feature(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        return _SPECIAL.get(v)
    return None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def decode(value: bytes | None, features):
    """(parsed, request_id, model, {feature: value})"""
    empty = {f: None for f in features}
    if value is None:
        return False, None, None, empty
    obj = _loads_object(value.decode("utf-8", "replace"))
    if obj is None:
        return False, None, None, empty
    payload = obj.get("payload")
    feats = ({f: _feature(payload.get(f)) for f in features} if isinstance(payload, dict)
             else empty)
    return True, _text(obj.get("request_id")), _text(obj.get("model")), feats


def record_key(key: bytes | None):
    if key is None or key == b"":
        return None
    return key.decode("utf-8", "replace")
