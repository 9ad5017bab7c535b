"""The national notifications as analysts want them: typed dates and weeks, clean codes, case definitions and findings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.functions.codes import strip_space
from sentinela.functions.dates import epi_week_of, lenient_date
from sentinela.functions.text import clean_text
from sentinela.sources.releases import publish, read_published
from sentinela.sources.tables import with_source_columns
from sentinela.sources.versions import new_version
from sentinela.sqlparts import clean as sql_clean
from sentinela.sqlparts import date as sql_date

CASE_CLASSES = {"13": "confirmed", "5": "discarded", "8": "inconclusive"}
CHECKS = ("notified_before_onset", "entered_before_onset", "notification_year", "onset_week")


def municipality_code(c: str) -> Column:
    """The six-digit code of a text with six or seven digits, white space around them aside; else null."""
    return F.nullif(F.regexp_extract(strip_space(clean_text(c)), r"^([0-9]{6})[0-9]?\z", 1), F.lit(""))


def age_in_years(c: str) -> Column:
    """Years of a coded age (unit, then three digits): unit 4 counts years, 1 to 3 shorter times; null if unknown."""
    return F.when(F.col(c).rlike(r"^4[0-9]{3}\z"), F.substring(c, 2, 3).cast("int")).when(F.col(c).rlike(r"^[123][0-9]{3}\z"), 0)


def standard_notifications(notifications: DataFrame) -> DataFrame:
    """Every notification with typed columns; ``issues`` names the checks it fails, joined by commas.

    Repeated rows stay repeated.  Values that cannot be read are null, and a
    check that lacks a value doesn't fail: notified or entered before onset,
    ``NU_ANO`` other than the year of notification, ``SEM_PRI`` other than the
    week of the onset date.
    """
    valid_week = F.col("SEM_PRI").rlike(r"^[0-9]{4}(0[1-9]|[1-4][0-9]|5[0-3])\z")
    classes = F.create_map(*[F.lit(x) for pair in CASE_CLASSES.items() for x in pair])
    read = with_source_columns(notifications).select(
        "source_file",
        lenient_date("DT_NOTIFIC").alias("notified"), lenient_date("DT_SIN_PRI").alias("onset"), lenient_date("DT_DIGITA").alias("entered"),
        F.when(valid_week, F.substring("SEM_PRI", 1, 4).cast("int")).alias("epi_year"),
        F.when(valid_week, F.substring("SEM_PRI", 5, 2).cast("int")).alias("epi_week"),
        municipality_code("ID_MUNICIP").alias("notifier"), municipality_code("ID_MN_RESI").alias("residence"),
        age_in_years("NU_IDADE_N").alias("age_years"),
        F.try_element_at(classes, F.coalesce("CLASSI_FIN", F.lit(""))).alias("case_class"),
        F.coalesce((F.col("FEBRE") == "1") & ((F.coalesce("ARTRALGIA", F.lit("")) == "1") | (F.coalesce("ARTRITE", F.lit("")) == "1")),
                   F.lit(False)).alias("suspected"),
        clean_text("NU_ANO").alias("_year"), F.when(F.col("SEM_PRI").rlike(r"^[0-9]{6}\z"), F.col("SEM_PRI")).alias("_week"))
    failed = (F.col("notified") < F.col("onset"), F.col("entered") < F.col("onset"),
              F.col("_year") != F.year("notified").cast("string"), F.col("onset").isNotNull() & (F.col("_week") != epi_week_of("onset")))
    issues = F.concat_ws(",", *[F.when(wrong, F.lit(name)) for name, wrong in zip(CHECKS, failed, strict=True)])
    return read.withColumn("issues", F.nullif(issues, F.lit(""))).drop("_year", "_week")


def failed_checks(standard: DataFrame) -> DataFrame:
    """(source_file, n_rows, and for each check the rows that fail it)."""
    failed = F.split(F.coalesce("issues", F.lit("")), ",")
    return standard.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.array_contains(failed, name)).alias(name) for name in CHECKS])


def publish_standard_notifications(notifications: DataFrame, out_dir: str) -> DataFrame:
    """Write the standardized table and its report of failed checks per file; return the table.

    The notifications are read once: the report reads two columns of the
    written table.  Both become visible together (``sources.releases``).
    """
    spark = notifications.sparkSession
    outputs = {name: new_version(f"{out_dir}/{name}") for name in ("standard_notifications", "failed_checks")}
    standard = standard_notifications(notifications)
    standard.write.parquet(outputs["standard_notifications"])
    failed_checks(spark.read.schema(standard.schema).parquet(outputs["standard_notifications"])).write.parquet(outputs["failed_checks"])
    publish(spark, out_dir, outputs)
    return read_published(spark, out_dir, "standard_notifications")


def _code_sql(column: str) -> str:
    return f"nullif(regexp_extract(regexp_replace({sql_clean(column)}, '^\\s+|\\s+$', '', 'g'), '^([0-9]{{6}})[0-9]?$', 1), '')"


# Expected-result SQL: every notification, typed and checked.
STANDARD_NOTIFICATIONS_SQL = f"""
WITH t AS (
  SELECT *, {sql_date('DT_NOTIFIC')} AS notified, {sql_date('DT_SIN_PRI')} AS onset, {sql_date('DT_DIGITA')} AS entered,
         regexp_full_match(SEM_PRI, '[0-9]{{4}}(0[1-9]|[1-4][0-9]|5[0-3])') AS week_ok,
         {sql_date('DT_SIN_PRI')} + CAST(3 - dayofweek({sql_date('DT_SIN_PRI')}) AS INTEGER) AS wed
  FROM notifications
)
SELECT source_file, notified, onset, entered,
       CASE WHEN week_ok THEN CAST(SEM_PRI[1:4] AS INTEGER) END AS epi_year,
       CASE WHEN week_ok THEN CAST(SEM_PRI[5:6] AS INTEGER) END AS epi_week,
       {_code_sql('ID_MUNICIP')} AS notifier, {_code_sql('ID_MN_RESI')} AS residence,
       CASE WHEN regexp_full_match(NU_IDADE_N, '4[0-9]{{3}}') THEN CAST(NU_IDADE_N[2:4] AS INTEGER)
            WHEN regexp_full_match(NU_IDADE_N, '[123][0-9]{{3}}') THEN 0 END AS age_years,
       CASE CLASSI_FIN WHEN '13' THEN 'confirmed' WHEN '5' THEN 'discarded' WHEN '8' THEN 'inconclusive' END AS case_class,
       coalesce(FEBRE = '1' AND (ARTRALGIA = '1' OR ARTRITE = '1'), false) AS suspected,
       nullif(concat_ws(',', CASE WHEN notified < onset THEN 'notified_before_onset' END,
         CASE WHEN entered < onset THEN 'entered_before_onset' END,
         CASE WHEN {sql_clean('NU_ANO')} <> CAST(year(notified) AS VARCHAR) THEN 'notification_year' END,
         CASE WHEN regexp_full_match(SEM_PRI, '[0-9]{{6}}')
               AND SEM_PRI <> printf('%04d%02d', year(wed), (dayofyear(wed) - 1) // 7 + 1) THEN 'onset_week' END), '') AS issues
FROM t
"""
