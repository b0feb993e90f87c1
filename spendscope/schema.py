"""Column names, missing-value tokens and schemas of the order-line tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven business columns every received order-line file must carry, in
# the order they are reported when missing.
REQUIRED_COLUMNS = [
    "PO_ID",
    "Supplier",
    "Order_Date",
    "Delivery_Date",
    "Item_Category",
    "Order_Status",
    "Quantity",
    "Unit_Price",
    "Negotiated_Price",
    "Defective_Units",
    "Compliance",
]

# Free-text columns that come with the drops but are not required.
EXTRA_TEXT_COLUMNS = ["Buyer", "Notes"]

# Lineage columns attached to every raw line when a drop is loaded.
LINEAGE_COLUMNS = ["source_file", "line_no", "loaded_at"]

DATE_COLUMNS = ["Order_Date", "Delivery_Date"]
NUMERIC_COLUMNS = ["Quantity", "Unit_Price", "Negotiated_Price", "Defective_Units"]
TYPED_COLUMNS = DATE_COLUMNS + NUMERIC_COLUMNS

# Text values that the common CSV readers treat as "missing": the empty
# string and the usual NA spellings, matched exactly (case and spaces count).
MISSING_VALUE_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "-1.#IND",
    "-1.#QNAN",
    "1.#IND",
    "1.#QNAN",
]

# Columns derived by the feature step, in output order.
DERIVED_COLUMNS = [
    "Lead_Time_Days",
    "Total_Spend",
    "List_Spend",
    "Savings",
    "Savings_Rate",
    "Defect_Rate",
    "Is_Compliant",
    "Is_Delivered",
]

# The processed warehouse layout read by every dashboard and notebook report:
# the eleven business columns followed by the derived ones (19 columns).
PROCESSED_COLUMNS = REQUIRED_COLUMNS + DERIVED_COLUMNS

# Raw lines: business columns, the two free-text columns and lineage.
RAW_LINE_COLUMNS = REQUIRED_COLUMNS + EXTRA_TEXT_COLUMNS + LINEAGE_COLUMNS

# Processed lines built from CSV drops keep the free text and lineage too.
PROCESSED_LINE_COLUMNS = RAW_LINE_COLUMNS + DERIVED_COLUMNS

RAW_LINES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in REQUIRED_COLUMNS + EXTRA_TEXT_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

_DERIVED_TYPES = {"Lead_Time_Days": T.IntegerType(), "Is_Compliant": T.BooleanType(), "Is_Delivered": T.BooleanType()}
PROCESSED_LINES_SCHEMA = T.StructType(
    [T.StructField(f.name, T.DateType() if f.name in DATE_COLUMNS else T.DoubleType() if f.name in NUMERIC_COLUMNS else f.dataType) for f in RAW_LINES_SCHEMA]
    + [T.StructField(c, _DERIVED_TYPES.get(c, T.DoubleType())) for c in DERIVED_COLUMNS]
)
