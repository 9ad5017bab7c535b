"""Hand-made notification rows covering every rule of the slice and the curve.

All codes, names and dates are made up for the tests.  Codes 530010,
520800, 521250, 317040 and 520010 form the test region; 355030 is outside
it.  ROW labels each case and is an unknown column that must be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COLUMNS = ["source_file", "ROW", "NU_ANO", "DT_SIN_PRI", "SEM_PRI", "DT_DIGITA", "ID_MUNICIP", "ID_MN_RESI", "FEBRE"]

# (file, ROW, NU_ANO, onset, week, entry, notifier, residence, fever); "" is an empty CSV field.
ROWS = [
    ("CHIKBR25.csv", "1", "2025", "2025-03-02", "202510", "2025-03-02", "530010", "530010", "1"),
    ("CHIKBR25.csv", "2", "2025", "2025-03-02", "202510", "2025-03-09", "530010", "355030", "2"),
    ("CHIKBR25.csv", "3", "2025", "2025-03-02", "202510", "2025-09-18", "355030", "520800", "NA"),
    ("CHIKBR25.csv", "4", "2025", "2025-03-02", "202510", "2025-09-19", "355030", "355030", "1"),
    ("CHIKBR25.csv", "5", "2025", "2025-03-02", "202510", "2025-03-01", "530010", "", "1"),
    ("CHIKBR25.csv", "6", "2025", "2025-02-30", "", "2025-03-05", "317040", "317040", "1"),
    ("CHIKBR25.csv", "7", "2025", "2025-03-02", "202510", "2025-03-09", "5300108", "5300108", "1"),
    ("CHIKBR26.csv", "8", "2026", "2025-12-30", "202553", "2026-01-13", "530010", "530010", None),
    ("CHIKBR26.csv", "9", "2026", "2026-03-14", "202610", "2026-03-21", "521250", "521250", None),
    ("CHIKBR26.csv", "10", "2026", "2026-03-15", "202611", "2026-03-16", "530010", "521250", None),
    ("CHIKBR26.csv", "11", "2026", "", "", "2026-07-12", "355030", "355030", None),
]

MEMBERS = [
    ("530010", "5300108", "Capital Test", "DQ", 2_900_000, "made up"),
    ("520800", "5208004", "Formosa Test", "GQ", 120_000, "made up"),
    ("521250", "5212501", "Luz Test", "GQ", 200_000, "made up"),
    ("317040", "3170404", "Una Test", "MQ", 90_000, "made up"),
    ("520010", "5200100", "Silent Test", "GQ", 17_000, "made up"),
]
MEMBER_SCHEMA = "cod6 string, cod7 string, nome string, uf string, populacao bigint, fonte string"


def notifications(spark: SparkSession, rows=ROWS) -> DataFrame:
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLUMNS))


def members(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(MEMBERS, MEMBER_SCHEMA)
