"""The voucher import as a job: many invoice files in, one batch per file out.

Steps, all as Spark jobs over the staged feed:

1. block files whose header line lacks a field, and stage the records of the
   others once in the shared folder (they feed every output);
2. gate each file on the file rules; invalid files are blocked by an anti join
   on ``source_file`` -- no per-file branching on the driver;
3. judge the vouchers of valid files against master data;
4. claim a range of batch and voucher numbers for the accepted ones, which no
   other import can get (:mod:`ledgerkit.sources.counters`), and number them;
5. build vouchers, G/L and expense distributions and batch headers;
6. write them with the per-file summary and the reject log, and publish all of
   them at once.

Nothing is written for a file without an accepted voucher.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators import build, feed as feedops, lookups, verdicts as verdictops
from ledgerkit.operators.settings import attach_settings
from ledgerkit.operators.verdicts import MasterData
from ledgerkit.session import stage
from ledgerkit.sources import feed_text
from ledgerkit.sources.counters import claim_numbers
from ledgerkit.sources.sinks import (
    next_version_id,
    publish_version,
    published_tables,
    version_path,
    write_observed,
)

#: The tables an import adds records to.
RECORDS = ("voucher_batch", "voucher", "gl_distribution", "expense_distribution")


@dataclass
class ImportResult:
    """The outputs of one import; the gate, the verdicts and the numbering are staged."""

    gate: DataFrame
    verdicts: DataFrame
    summary: DataFrame
    reject_log: DataFrame
    numbered: DataFrame
    vouchers: DataFrame
    gl_distributions: DataFrame
    expense_distributions: DataFrame
    batches: DataFrame

    def outputs(self) -> dict[str, DataFrame]:
        return {
            "voucher_batch": self.batches,
            "voucher": self.vouchers,
            "gl_distribution": self.gl_distributions,
            "expense_distribution": self.expense_distributions,
            "import_summary": self.summary,
            "voucher_source": self.numbered,
        }


def last_voucher_number(posted_voucher: DataFrame):
    """The largest posted voucher number, as a scalar subquery column."""
    return posted_voucher.agg(F.max("voucher_nbr")).scalar()


def _rename_warnings(feed: DataFrame, renames: DataFrame, numbered: DataFrame) -> DataFrame:
    """Log records of imported vouchers whose new invoice number is too long or not the only one."""
    imported = lookups.rename_collisions(renames).join(numbered, ["source_file", "line_no"], "left_semi")
    headers = feed.select("source_file", "line_no", "vendor_code", "invoice_nbr")
    return imported.join(headers, ["source_file", "line_no"]).select(
        "source_file", "line_no", F.col("warning").alias("rule"), F.lit("warning").alias("severity"), "vendor_code", "invoice_nbr"
    )


def plan_import(
    feed: DataFrame,
    masters: MasterData,
    on_duplicate: str = "reject",
    allow_partial: bool = True,
    title: str = build.DEFAULT_BATCH_TITLE,
    run_ts: dt.datetime | None = None,
    last_batch: int = build.DEFAULT_LAST_BATCH,
    last_voucher=None,
    claim: Callable[[int, int], tuple[int, int]] | None = None,
    voucher_options: str = build.DEFAULT_VOUCHER_OPTIONS,
    discount_account: int = build.DEFAULT_DISCOUNT_ACCOUNT,
) -> ImportResult:
    """Plan every output of an import over ``feed``.

    The file gate, the verdicts and the numbering feed many outputs, so each is
    written once to the shared folder (:func:`ledgerkit.session.stage`); the
    outputs themselves stay lazy.  ``on_duplicate='rename'`` accepts
    already-posted invoices under new numbers (see
    :func:`ledgerkit.operators.lookups.rename_duplicates`).
    With ``allow_partial=False`` a file imports only when all its vouchers pass.
    ``claim`` is told how many batches and vouchers there are and gives the last
    numbers issued before them, in place of ``last_batch`` and ``last_voucher``.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    gate = stage(feedops.file_gate(feed))
    verdicts = stage(verdictops.voucher_verdicts(feed, masters, gate, on_duplicate))
    summary = verdictops.import_summary(feed, gate, verdicts)
    if not allow_partial:
        ok_files = summary.filter(F.col("outcome") == F.lit("ok")).select("source_file")
        verdicts_used = verdicts.join(ok_files, "source_file", "left_semi")
    else:
        verdicts_used = verdicts
    last = last_voucher_number(masters.posted_voucher) if last_voucher is None else last_voucher
    if claim is not None:
        last_batch, last = claim(*verdicts_used.where("accepted").agg(F.count_distinct("source_file"), F.count("*")).first())
    numbered = stage(build.number_vouchers(verdicts_used, last, last_batch))
    log = verdictops.reject_log(feed, masters, on_duplicate, gate=gate, verdicts=verdicts)
    renames = None
    if on_duplicate == "rename":
        renames = stage(lookups.rename_duplicates(feed, masters.ap_vendor, masters.posted_voucher))
        log = log.unionByName(_rename_warnings(feed, renames, numbered))
    vouchers = build.build_ap_vouchers(
        feed, numbered, masters.ap_vendor, default_discount_account=discount_account, renames=renames
    ).unionByName(build.build_trust_vouchers(feed, numbered, masters.ap_vendor, masters.client, masters.matter, renames))
    gl = build.build_gl_distributions(feed, numbered, masters.chart).unionByName(
        build.build_default_gl_distributions(feed, numbered, masters.ap_vendor)
    )
    expenses = build.build_expense_distributions(
        feed, numbered, masters.ap_vendor, masters.client, masters.matter, voucher_options
    )
    batches = build.batch_headers(numbered, run_ts, title)
    return ImportResult(gate, verdicts, summary, log, numbered, vouchers, gl, expenses, batches)


def run_import(
    spark: SparkSession,
    feed: DataFrame,
    masters: MasterData,
    out_root: str,
    on_duplicate: str = "reject",
    allow_partial: bool = True,
    title: str = build.DEFAULT_BATCH_TITLE,
    run_ts: dt.datetime | None = None,
    firm_setting: DataFrame | None = None,
    blocked: DataFrame | None = None,
    run: str | None = None,
) -> dict[str, int]:
    """Run an import and publish its tables under ``out_root``; returns rows written per table.

    Batch and voucher numbers run on from the last import into ``out_root``, or
    from the counters in ``firm_setting``, which also gives the options for
    expense text and the discount account.  Imports may run side by side: each
    claims numbers of its own.  All tables and the reject log, to which
    ``blocked`` is added, are published as one version, so a run that stops
    leaves nothing visible.  Read a table of all imports with
    :func:`ledgerkit.sources.sinks.published_rows`.

    A ``run`` of a given name, without hyphens, is imported once: after a stop
    it gets the same numbers again, and once published it is left as it is.
    """
    run = run or uuid.uuid4().hex
    done = published_tables(spark, out_root, run)
    if done:
        return {name: spark.read.parquet(*paths).count() for name, paths in done.items() if name != "reject_log"}
    settings = attach_settings(firm_setting).first() if firm_setting is not None else None
    settings = {name: value for name, value in settings.asDict().items() if value is not None} if settings else {}
    last_batch = settings.get("last_batch_nbr", build.DEFAULT_LAST_BATCH)
    last_voucher = settings.get("last_voucher_nbr")
    if last_voucher is None:
        last_voucher = masters.posted_voucher.agg(F.max("voucher_nbr")).first()[0] or 0
    options = settings.get("voucher_options")
    result = plan_import(
        stage(feed),
        masters,
        on_duplicate,
        allow_partial,
        title,
        run_ts,
        claim=lambda batches, vouchers: claim_numbers(spark, out_root, run, batches, vouchers, last_batch, last_voucher),
        voucher_options=",".join(options) if options else build.DEFAULT_VOUCHER_OPTIONS,
        discount_account=settings.get("default_discount_account", build.DEFAULT_DISCOUNT_ACCOUNT),
    )
    log = result.reject_log if blocked is None else result.reject_log.unionByName(blocked)
    tables = result.outputs() | {"reject_log": log}
    version = next_version_id(spark, out_root, run)
    # An attempt has a folder of its own, so that nothing left by a stopped one is in the way.
    attempt = os.path.join(version, uuid.uuid4().hex[:8])
    paths = {name: version_path(out_root, attempt, name) for name in tables}
    written = {name: write_observed(df, paths[name], name) for name, df in tables.items()}
    publish_version(spark, out_root, version, paths)
    return {name: written[name] for name in result.outputs()}


def import_files(
    spark: SparkSession, voucher_csv: DataFrame, masters: MasterData, firm_setting: DataFrame, out_root: str, **options
) -> dict[str, int]:
    """Import invoice files as delivered (source_file, content); ``options`` are those of :func:`run_import`.

    A file whose header line lacks a field is blocked and logged under rule V1, at its first record.
    """
    # Many texts may lie in one part; dealt out, they are read side by side and their records stay spread.
    voucher_csv = stage(voucher_csv.repartition("source_file"))
    headers = feed_text.check_headers(voucher_csv)
    sound = voucher_csv.join(headers.where("valid"), "source_file", "left_semi")
    blocked = headers.where("not valid").select(
        "source_file",
        F.lit(1).cast("bigint").alias("line_no"),
        F.lit("V1").alias("rule"),
        F.lit("file").alias("severity"),
        F.lit(None).cast("string").alias("vendor_code"),
        F.lit(None).cast("string").alias("invoice_nbr"),
    )
    feed = feed_text.feed_of_texts(sound)
    return run_import(spark, feed, masters, out_root, firm_setting=firm_setting, blocked=blocked, **options)
