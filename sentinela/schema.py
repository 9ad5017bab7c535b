"""Column names, code lists and defaults shared by every job.

Notification files carry every value as text.  The names below are the
columns the jobs keep from each yearly file, in the order in which the
regional slice writes them.
"""

from __future__ import annotations

# The 43 source columns kept from a notification file, in output order:
# time (6), place (4), person (4), outcome (7), laboratory (5),
# symptoms (10) and comorbidities (7).
SOURCE_COLUMNS: tuple[str, ...] = (
    "NU_ANO", "DT_NOTIFIC", "SEM_NOT", "DT_SIN_PRI", "SEM_PRI", "DT_DIGITA",
    "SG_UF_NOT", "ID_MUNICIP", "SG_UF", "ID_MN_RESI",
    "NU_IDADE_N", "CS_SEXO", "CS_GESTANT", "CS_RACA",
    "CLASSI_FIN", "CRITERIO", "EVOLUCAO", "DT_OBITO", "DT_ENCERRA", "HOSPITALIZ", "DT_INVEST",
    "RES_CHIKS1", "RES_CHIKS2", "RESUL_PRNT", "RESUL_SORO", "RESUL_PCR_",
    "FEBRE", "MIALGIA", "CEFALEIA", "ARTRALGIA", "ARTRITE", "EXANTEMA",
    "DOR_RETRO", "NAUSEA", "VOMITO", "CONJUNTVIT",
    "HIPERTENSA", "DIABETES", "RENAL", "AUTO_IMUNE", "HEPATOPAT", "ACIDO_PEPT", "HEMATOLOG",
)

# Columns a yearly file must have; a file lacking any of them is rejected.
REQUIRED_COLUMNS: tuple[str, ...] = ("ID_MUNICIP", "ID_MN_RESI", "SEM_PRI", "NU_ANO")

# Columns the regional slice derives, appended after the source columns.
DERIVED_COLUMNS: tuple[str, ...] = (
    "ANO_EPI", "SE", "MUN_NOTIF_NOME", "MUN_RESI_NOME", "MUN_RESI_UF", "FORA_DO_MUN",
)

SLICE_COLUMNS: tuple[str, ...] = SOURCE_COLUMNS + DERIVED_COLUMNS

# Texts that stand for a missing value (the empty string and the usual
# spreadsheet and dataframe spellings of "not available").  They are
# compared exactly: case and surrounding white space matter.
MISSING_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

DATE_COLUMNS: tuple[str, ...] = (
    "DT_NOTIFIC", "DT_SIN_PRI", "DT_DIGITA", "DT_OBITO", "DT_ENCERRA", "DT_INVEST",
)

SYMPTOM_COLUMNS: tuple[str, ...] = (
    "FEBRE", "MIALGIA", "CEFALEIA", "ARTRALGIA", "ARTRITE", "EXANTEMA",
    "DOR_RETRO", "NAUSEA", "VOMITO", "CONJUNTVIT",
)

COMORBIDITY_COLUMNS: tuple[str, ...] = (
    "HIPERTENSA", "DIABETES", "RENAL", "AUTO_IMUNE", "HEPATOPAT", "ACIDO_PEPT", "HEMATOLOG",
)

LAB_COLUMNS: tuple[str, ...] = ("RES_CHIKS1", "RES_CHIKS2", "RESUL_PRNT", "RESUL_SORO", "RESUL_PCR_")

# Defaults of the delay curve: cohorts whose onset is at least this many
# days before the snapshot are mature; delays above the cap are dropped.
MATURITY_DAYS = 120
MAX_DELAY = 200
# A mature cohort smaller than this still gives a curve, with a warning.
SMALL_COHORT = 1000

# Yearly files are named <prefix><yy>.csv, yy = notification year mod 100.
FILE_PREFIX = "CHIKBR"
EXPECTED_YEARS: tuple[int, ...] = (2021, 2022, 2023, 2024, 2025, 2026)

# Calendar range of a valid date; values outside it are treated as no date.
MIN_DATE = "1677-09-22"
MAX_DATE = "2262-04-11"
