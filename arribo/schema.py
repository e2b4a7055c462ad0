"""Column names, header spellings and message schemas of the arrivals data.

Landed report rows keep every value as text.  Cleaning parses the counts,
the year, the month and the coordinates into typed columns with the ASCII
names used throughout the library; exports and messages map them back to
the Spanish headers that the source files and topics carry.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landed rows: lineage columns, then the nine report fields as raw text.
LINEAGE_COLUMNS = ["source_file", "line_no", "loaded_at"]
REPORT_FIELDS = [
    "year",
    "month",
    "nationality",
    "iso_code",
    "female",
    "male",
    "unspecified",
    "total",
    "lat_lon",
]
RAW_COLUMNS = LINEAGE_COLUMNS + REPORT_FIELDS
COUNT_COLUMNS = ["female", "male", "unspecified", "total"]

# Source headers of the report files and the column each one maps to.  The
# country-code header comes in three spellings.
HEADER_TO_COLUMN = {
    "Año": "year",
    "Mes": "month",
    "Nacionalidad": "nationality",
    "Codigo Iso 3166": "iso_code",
    "Código Iso 3166": "iso_code",
    "Codigo_Iso": "iso_code",
    "Femenino": "female",
    "Masculino": "male",
    "Indefinido": "unspecified",
    "Total": "total",
    "Latitud - Longitud": "lat_lon",
}
ISO_HEADERS = ["Codigo Iso 3166", "Código Iso 3166", "Codigo_Iso"]
UNSPECIFIED_HEADER = "Indefinido"

# Headers of a valued-periods CSV file and the column each one maps to.
PERIOD_HEADER_TO_COLUMN = {
    "VALOR": "amount",
    "VIGENCIADESDE": "valid_from",
    "VIGENCIAHASTA": "valid_to",
}

# Spanish month names, January to December, as compared after lower-casing.
MONTH_NAMES = [
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
]

# Filler for a missing unspecified count in the export cleaning.
UNKNOWN_TEXT = "Desconocido"

# Message topics: JSON records and unquoted comma-delimited lines.
JSON_TOPIC = "sensor_data_analisis"
DELIMITED_TOPIC = "ingresos_extranjeros"

# Columns of a message as a topic delivers it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# JSON message record.  Counts must be JSON integers and the coordinates JSON
# numbers.  The year and the text fields are variants, which keep their JSON
# type: a year may be a number or a text, and a number is no text.  Both spellings of the
# country-code key are read.
JSON_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("Año", T.VariantType()),
        T.StructField("Mes", T.VariantType()),
        T.StructField("Nacionalidad", T.VariantType()),
        T.StructField("Codigo Iso 3166", T.VariantType()),
        T.StructField("Código Iso 3166", T.VariantType()),
        T.StructField("Femenino", T.IntegerType()),
        T.StructField("Masculino", T.IntegerType()),
        T.StructField("Total", T.IntegerType()),
        T.StructField("Latitud", T.DoubleType()),
        T.StructField("Longitud", T.DoubleType()),
    ]
)
JSON_COUNT_KEYS = ["Femenino", "Masculino", "Total"]

# Positional fields of a delimited message; the last three are counts.
DELIMITED_FIELDS = ["year", "month", "nationality", "iso_code", "female", "male", "total"]
DELIMITED_COUNT_FIELDS = ["female", "male", "total"]
