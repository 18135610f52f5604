"""Names shared by training and serving.

These values are part of the data model: the training tables use these column
names, requests name these models, and the fitted pipelines expect the features
in exactly this order.
"""

# The eight concrete mix features, in the order the strength models consume them.
MIX_FEATURES = (
    "Cement",
    "BlastFurnaceSlag",
    "FlyAsh",
    "Water",
    "Superplasticizer",
    "CoarseAggregate",
    "FineAggregate",
    "Age",
)
# Measured compressive strength in MPa, the regression target.
MIX_TARGET = "Strength"
# Derived strength class, the classification target.
MIX_CLASS = "concrete_class"
# Key of a mix test; the keyed train/test split hashes it.
MIX_KEY = "sample_id"

# Non-feature column of the news export, and its raw popularity target.
NEWS_URL = "url"
NEWS_TARGET = "shares"

# Model names served by the default workers.
STRENGTH_REGRESSION_MODEL = "concrete_strength_rf_regression"
STRENGTH_CLASSIFICATION_MODEL = "concrete_strength_rf_classification"
NEWS_REGRESSION_MODEL = "online_news_rf_regression"

# Kafka topics of the request/response protocol.
REQUEST_TOPIC = "concrete.model.request"
RESPONSE_TOPIC = "concrete.model.response"

# Reply status of every answered request.
STATUS_OK = "OK"

# Seed and training share of the keyed and random 80/20 splits.
SPLIT_SEED = 42
TRAIN_PERCENT = 80
