"""Column lists and schemas of the raw tables and of model inputs."""

from pyspark.sql import types as T

# The nine data columns of a raw transaction file, in file order.  The id keeps
# the source's own spelling so that files and topics bind unchanged.
TRANSACTION_ID = "tranaction_id"
TRANSACTION_COLUMNS = [
    "tranaction_id", "tx_datetime", "customer_id", "terminal_id", "tx_amount",
    "tx_time_seconds", "tx_time_days", "tx_fraud", "tx_fraud_scenario",
]
# The seven fields a transaction message or scoring request carries (no label).
MESSAGE_COLUMNS = TRANSACTION_COLUMNS[:7]
# Fraud model inputs, in vector order, and its label.
FRAUD_FEATURES = ["terminal_id", "tx_amount", "tx_time_seconds", "tx_time_days"]
FRAUD_LABEL = "tx_fraud"
SOURCE_FILE = "source_file"

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("tranaction_id", T.LongType()),
    T.StructField("tx_datetime", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("terminal_id", T.IntegerType()),
    T.StructField("tx_amount", T.DoubleType()),
    T.StructField("tx_time_seconds", T.IntegerType()),
    T.StructField("tx_time_days", T.IntegerType()),
    T.StructField("tx_fraud", T.IntegerType()),
    T.StructField("tx_fraud_scenario", T.IntegerType()),
])
MESSAGE_SCHEMA = T.StructType(TRANSACTION_SCHEMA.fields[:7])

# Churn customers: numeric and categorical model inputs and the label.
CHURN_NUMERIC = ["CreditScore", "Age", "Tenure", "Balance", "NumOfProducts",
                 "EstimatedSalary"]
CHURN_CATEGORICAL = ["Geography", "Gender", "HasCrCard", "IsActiveMember"]
CHURN_LABEL = "Exited"
CUSTOMER_COLUMNS = [
    "CustomerId", "Surname", "CreditScore", "Geography", "Gender", "Age",
    "Tenure", "Balance", "NumOfProducts", "HasCrCard", "IsActiveMember",
    "EstimatedSalary", "Exited",
]
CUSTOMER_SCHEMA = T.StructType([
    T.StructField("CustomerId", T.LongType()),
    T.StructField("Surname", T.StringType()),
    T.StructField("CreditScore", T.IntegerType()),
    T.StructField("Geography", T.StringType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Age", T.DoubleType()),
    T.StructField("Tenure", T.IntegerType()),
    T.StructField("Balance", T.DoubleType()),
    T.StructField("NumOfProducts", T.IntegerType()),
    T.StructField("HasCrCard", T.DoubleType()),
    T.StructField("IsActiveMember", T.DoubleType()),
    T.StructField("EstimatedSalary", T.DoubleType()),
    T.StructField("Exited", T.IntegerType()),
])

# Scoring-request fields (wire names) and the model column each one feeds,
# with the type the model expects.  Order is the order bad fields are named in.
REQUEST_INTEGER_FIELDS = {"credit_score": "CreditScore", "tenure": "Tenure",
                          "num_of_products": "NumOfProducts"}
REQUEST_DECIMAL_FIELDS = {"age": "Age", "balance": "Balance",
                          "has_cr_card": "HasCrCard",
                          "is_active_member": "IsActiveMember",
                          "estimated_salary": "EstimatedSalary"}
REQUEST_TEXT_FIELDS = {"geography": "Geography", "gender": "Gender"}

# Regression task: label and raw inputs (sex is treated as a category).
REGRESSION_LABEL = "bp"
REGRESSION_NUMERIC = ["age", "bmi"]
REGRESSION_CATEGORICAL = "sex"
