"""Fixed values of the fraud-scoring workflow.

Every job takes these as defaults of its own arguments, so a caller can
change one without touching the code.
"""

# The two transaction types that carry fraud; rows of other types are not scored.
KEPT_TYPES = ("TRANSFER", "CASH_OUT")

# Every transaction type the export may legitimately contain.
KNOWN_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")

# Raw export balance columns and the names the model and messages use.
BALANCE_RENAMES = {
    "oldbalanceOrg": "oldBalanceOrig",
    "newbalanceOrig": "newBalanceOrig",
    "oldbalanceDest": "oldBalanceDest",
    "newbalanceDest": "newBalanceDest",
}

# Model inputs, in the order the feature vector uses.
FEATURES = ("step", "type", "amount", "oldBalanceOrig", "newBalanceOrig",
            "oldBalanceDest", "newBalanceDest")

# Inputs the model label-encodes.
ENCODED_FEATURES = ("type",)

# Money columns of a prepared row.
MONEY_COLUMNS = ("amount", "oldBalanceOrig", "newBalanceOrig", "oldBalanceDest", "newBalanceDest")

# Positional cells of one row inside a topic message.
MESSAGE_CELLS = ("id", "step", "type", "amount", "nameOrig", "oldBalanceOrig",
                 "newBalanceOrig", "nameDest", "oldBalanceDest", "newBalanceDest",
                 "isFlaggedFraud")

LABEL = "isFraud"
FLAG = "isFlaggedFraud"

# Probability above which a row is predicted fraud (strictly greater).
THRESHOLD = 0.5

SEED = 42

# Split fractions: 30% test, then 97% of the rest is the stream pool.
TEST_FRACTION = 0.3
STREAM_FRACTION = 0.97

# Stratified tuning sample of the training rows.
TUNE_FRACTION_INITIAL = 0.2
TUNE_FRACTION_RETRAIN = 0.3

N_FOLDS = 3

# Tuning grid as (max_depth, pos_weight), in candidate order 0..3.
GRID = ((1, 1.0), (1, 9.0), (3, 1.0), (3, 9.0))

# Boosting rounds and learning rate of every fit.
N_ROUNDS = 100
STEP_SIZE = 0.3

# Traffic drawn from the stream pool for publishing.
N_DRAWS = 5
DRAW_SIZES = (1000, 2000)

# Consumer group whose committed position marks landed rows as used.
MODEL_UPDATE_GROUP = "model-update"

# Response key of the scoring endpoint.
RESPONSE_KEY = "Probability of fraud"

# Run-log metric names and status texts, as recorded by training runs.
METRIC_F1 = "F1 score"
METRIC_PRECISION = "Precision score"
METRIC_RECALL = "Recall score"
METRIC_TRAIN_SIZE = "Train size"
METRIC_BASE_ROWS = "Number of samples used for original model"
METRIC_NEW_ROWS = "Number of new samples used for updated model"
STATUS_REPLACED = "the model from this run replaced the current version "
STATUS_KEPT = "the model from this run did not replace the current version "
STATUS_TRIAL = "the model from this run is a trial"
