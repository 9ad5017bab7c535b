"""The whole surveillance run: national rows to the regional slice and the delay curve.

Plan.  The national table is read once and staged in the shared folder:

* a regional row keeps its slice columns;
* any other row keeps only what the delay curve and the reports need: its
  file, its onset day and its delay.  Its other columns are null, which
  Parquet stores in next to nothing.

Staging needs no shuffle, so it is as even as the input's files, however
often a row is repeated and however skewed files or municipalities are.  The
staged table cuts lineage: a lost executor never forces a second read of the
input, and both outputs and every report come from the same read.

Guards run on the staged table before anything is written: a missing
required column, an empty slice or an empty mature cohort stops the run
with the previous outputs untouched.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sentinela.functions.dates import lenient_date
from sentinela.functions.text import TOKENS, clean_text, sql_name
from sentinela.functions.weeks import epi_week, epi_year
from sentinela.operators.audit import year_mismatch_of
from sentinela.operators.delay import curve_from_cells, snapshot_of
from sentinela.operators.region import Region, region_from_members
from sentinela.schema import MATURITY_DAYS, MAX_DELAY, SLICE_COLUMNS, SMALL_COHORT, SOURCE_COLUMNS
from sentinela.session import run_dir
from sentinela.sources.releases import publish
from sentinela.sources.sinks import write_curve, write_slice
from sentinela.sources.tables import with_source_columns
from sentinela.sources.versions import new_version
from sentinela.sqlparts import SLICE_CTE_SQL, cohort_ctes

log = logging.getLogger("sentinela.run")

_GROUP_COLS = ("notifier_cod6", "residence_cod6")
_CODES = ("ID_MUNICIP", "ID_MN_RESI")


def stage(notifications: DataFrame, region: Region, max_delay: int = MAX_DELAY) -> DataFrame:
    """Every national row with what the slice, the curve and the reports need of it (see module docs).

    Only the two code columns are cleaned before the member lookups; the
    other source columns are cleaned for regional rows alone.
    """
    df = with_source_columns(notifications)
    if "source_file" not in df.columns:
        df = df.withColumn("source_file", F.lit(None).cast("string"))
    base = df.select(
        "source_file", *[c for c in SOURCE_COLUMNS if c not in _CODES],
        *[clean_text(c).alias(c) for c in _CODES],
        lenient_date("DT_SIN_PRI").alias("_onset"),
        lenient_date("DT_DIGITA").alias("_entry"),
    )
    notifier = region.lookup(F.col("cod6").alias("notifier_cod6"), F.col("nome").alias("MUN_NOTIF_NOME"))
    residence = region.lookup(F.col("cod6").alias("residence_cod6"), F.col("nome").alias("MUN_RESI_NOME"),
                              F.col("uf").alias("MUN_RESI_UF"))
    looked = (
        base.join(notifier, F.col("ID_MUNICIP") == F.col("notifier_cod6"), "left")
        .join(residence, F.col("ID_MN_RESI") == F.col("residence_cod6"), "left")
    )
    in_slice = F.col("notifier_cod6").isNotNull() | F.col("residence_cod6").isNotNull()
    same = F.col("ID_MUNICIP").isNotNull() & F.col("ID_MN_RESI").isNotNull() & (F.col("ID_MUNICIP") == F.col("ID_MN_RESI"))
    derived = {
        "ANO_EPI": epi_year(clean_text("SEM_PRI")),
        "SE": epi_week(clean_text("SEM_PRI")),
        "FORA_DO_MUN": F.when(same, F.lit("0")).otherwise(F.lit("1")),
    }
    delay = F.datediff("_entry", "_onset")
    complete = F.col("_onset").isNotNull() & F.col("_entry").isNotNull()
    bounded = complete & delay.between(0, max_delay)

    member = "(notifier_cod6 IS NOT NULL OR residence_cod6 IS NOT NULL)"

    def kept(c: str) -> Column:
        if c in derived:
            return F.when(in_slice, derived[c]).alias(c)
        n = sql_name(c)
        value = (f"CASE WHEN {n} IN {TOKENS} THEN NULL ELSE {n} END"
                 if c in SOURCE_COLUMNS and c not in _CODES else n)
        return F.expr(f"CASE WHEN {member} THEN {value} END").alias(c)

    return looked.select(
        "source_file",
        in_slice.alias("in_slice"),
        complete.alias("complete"),
        F.when(bounded, F.col("_onset")).alias("onset"),
        F.when(bounded, delay).alias("delay"),
        F.col("_entry").alias("entry"),
        *[kept(c) for c in (*SLICE_COLUMNS, *_GROUP_COLS)],
    )


@dataclass(frozen=True)
class Run:
    """Everything a run derives from its staged table."""

    staged: DataFrame
    region: Region
    cells: DataFrame
    maturity: int = MATURITY_DAYS
    max_delay: int = MAX_DELAY

    @property
    def snapshot(self) -> Column:
        return snapshot_of(self.cells)

    @property
    def curve(self) -> DataFrame:
        """The published curve; running it fails when no case is mature."""
        return curve_from_cells(self.cells, self.snapshot, self.maturity, self.max_delay)

    @property
    def cohort_size(self) -> Column:
        """Mature cases, as a scalar subquery (0 when none)."""
        unchecked = curve_from_cells(self.cells, self.snapshot, self.maturity, self.max_delay, require=False)
        return F.coalesce(unchecked.agg(F.max("n_base")).scalar(), F.lit(0)).cast("bigint")

    @property
    def slice_rows(self) -> DataFrame:
        return self.staged.where("in_slice")

    @property
    def regional_slice(self) -> DataFrame:
        return self.slice_rows.select(*SLICE_COLUMNS)

    @property
    def file_funnel(self) -> DataFrame:
        return self.staged.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("national_rows"), F.count_if("in_slice").alias("regional_rows"))

    @property
    def year_mismatch(self) -> DataFrame:
        return year_mismatch_of(self.slice_rows)

    @property
    def silent_members(self) -> DataFrame:
        seen = (self.slice_rows.select(F.explode(F.array("notifier_cod6", "residence_cod6")).alias("cod6"))
                .where(F.col("cod6").isNotNull()).distinct())
        return self.region.members.join(seen, "cod6", "left_anti").select("cod6", "nome", "uf")

    @property
    def cases_by_epi_year(self) -> DataFrame:
        return (self.slice_rows.where(F.col("ANO_EPI").isNotNull())
                .groupBy(F.col("ANO_EPI").alias("ano_epi")).agg(F.count(F.lit(1)).alias("n")))

    @property
    def summary(self) -> DataFrame:
        return self.staged.agg(
            F.count(F.lit(1)).alias("national_rows"),
            F.count_if("in_slice").alias("slice_rows"),
        ).select(
            "national_rows",
            "slice_rows",
            F.date_format(self.snapshot, "yyyy-MM-dd").alias("snapshot"),
            self.cohort_size.alias("n_base"),
            self.silent_members.agg(F.count(F.lit(1))).scalar().alias("silent_members"),
        )


def prepare_run(notifications: DataFrame, members: DataFrame, maturity: int = MATURITY_DAYS,
                max_delay: int = MAX_DELAY, work_dir: str | None = None) -> Run:
    """Stage the national rows once and land the staged table in the shared folder.

    Writing the staged table is the only job that reads the input; every
    later step reads the written table, which survives the loss of any
    executor.  ``work_dir`` defaults to a fresh folder under the shared
    folder named by ``spark.checkpoint.dir``.
    """
    region = region_from_members(members)
    staged = stage(notifications, region, max_delay)
    spark = staged.sparkSession
    path = f"{work_dir or run_dir(spark, 'surveillance_run')}/staged"
    staged.write.mode("errorifexists").parquet(path)
    landed = spark.read.parquet(path)
    # The histogram cells are bounded by calendar days x delays, so they are kept in memory
    # for the guards, the curve and the summary; a lost block is recomputed from the staged table.
    cells = landed.groupBy("complete", "onset", "delay").agg(
        F.count(F.lit(1)).alias("n"), F.max("entry").alias("max_entry")).persist()
    return Run(landed, region, cells, maturity, max_delay)


SUMMARY_SCHEMA = "national_rows bigint, slice_rows bigint, snapshot string, n_base bigint, silent_members bigint"


EMPTY_SLICE = "the regional slice is empty; has the municipality code format changed?"


class RunFailed(RuntimeError):
    """A guard stopped the run before any output was written."""


def check_run(run: Run, small_cohort: int = SMALL_COHORT) -> Row:
    """The run's summary row; fails on an empty slice or cohort and warns on a small cohort."""
    figures = run.summary.first()
    if not figures["slice_rows"]:
        raise RunFailed(EMPTY_SLICE)
    if not figures["n_base"]:
        raise RunFailed("no mature case: the delay curve has no cohort; load earlier years")
    if figures["n_base"] < small_cohort:
        log.warning("only %d mature cases; F(d) may be unstable", figures["n_base"])
    return figures


def write_outputs(run: Run, out_dir: str) -> dict[str, str]:
    """Write slice, curve and per-file reports under ``out_dir``; name and folder of each, for :func:`publish`."""
    written = {
        "delay_curve": write_curve(run.curve, f"{out_dir}/delay_curve"),
        "regional_slice": write_slice(run.regional_slice, f"{out_dir}/regional_slice"),
    }
    for name, report in (("file_funnel", run.file_funnel), ("year_mismatch", run.year_mismatch)):
        written[name] = new_version(f"{out_dir}/{name}")
        report.write.parquet(written[name])
    return written


def surveillance_run(notifications: DataFrame, members: DataFrame, out_dir: str | None,
                     maturity: int = MATURITY_DAYS, max_delay: int = MAX_DELAY,
                     small_cohort: int = SMALL_COHORT, work_dir: str | None = None) -> DataFrame:
    """Run the whole job and return its one-row summary.

    Checks required columns, stages the national rows once, fails before
    writing when the slice or the mature cohort is empty, warns on a small
    cohort, then writes ``regional_slice`` (one CSV sorted by ANO_EPI then SE,
    nulls last), ``delay_curve`` (one CSV ordered by dias) and the per-file
    tables ``file_funnel`` and ``year_mismatch`` under ``out_dir``.  All four
    replace the earlier ones for readers at the same moment
    (``sources.releases.read_published``).  Silent members are logged.  With
    ``out_dir`` None the guards run but nothing is written.  The staged table
    goes to ``work_dir`` (default: a fresh folder under the shared folder).
    """
    run = prepare_run(notifications, members, maturity, max_delay, work_dir=work_dir)
    spark = run.staged.sparkSession
    try:
        figures = check_run(run, small_cohort)
        if out_dir:
            publish(spark, out_dir, write_outputs(run, out_dir))
        silent = sorted(str(r["nome"]) for r in run.silent_members.collect())
        log.info("members without any notification: %d %s", len(silent), ", ".join(silent))
    finally:
        run.cells.unpersist()
    return spark.createDataFrame([tuple(figures)], SUMMARY_SCHEMA)


# Expected-result SQL: the run's summary row.
SURVEILLANCE_RUN_SQL = f"""
WITH {SLICE_CTE_SQL}, {cohort_ctes()}
SELECT CAST((SELECT count(*) FROM notifications) AS BIGINT) AS national_rows,
       CAST((SELECT count(*) FROM s) AS BIGINT) AS slice_rows,
       strftime((SELECT snap_day FROM snap), '%Y-%m-%d') AS snapshot,
       CAST((SELECT count(*) FROM cohort) AS BIGINT) AS n_base,
       CAST((SELECT count(*) FROM region_members m WHERE NOT EXISTS (
         SELECT 1 FROM notifications n WHERE n.ID_MUNICIP = m.cod6 OR n.ID_MN_RESI = m.cod6)) AS BIGINT)
         AS silent_members
"""
