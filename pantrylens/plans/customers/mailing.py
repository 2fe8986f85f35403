"""Export recipe suggestions as batch files for an email service."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantrylens.functions.text import normalize_search_term
from pantrylens.operators.ranking import with_row_number
from pantrylens.operators.sliced import with_group_totals
from pantrylens.plans.customers.profiles import duplicate_customer_groups
from pantrylens.plans.recipes.suggestions import report_recipe_suggestion
from pantrylens.sources import Source, Tables
from pantrylens.sources.editions import edition, fingerprint
from pantrylens.sources.folders import Folder
from pantrylens.sources.scratch import Scratch, materialize, release
from pantrylens.sources.sinks import OutputPath, resolve_output_folder, write_once

MESSAGE_COLUMNS = [
    "customer_id",
    "email",
    "first_name",
    "pref_1",
    "pref_2",
    "pref_3",
    "recipe_name",
]

_SOURCE_TABLES = (
    "customer_data",
    "customer_address",
    "us_cities",
    "customer_survey",
    "recipe_tags",
    "recipe",
)
_VALID_EMAIL_PATTERN = r"\A[^@\x00-\x20]++@[^@\x00-\x20]++\z"

# Quotes are escaped by doubling and whitespace is preserved. Null is written as an empty field, an empty string as "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def prepare_recipe_mailing(
    spark: SparkSession,
    source: Source,
    *,
    output: OutputPath = None,
    batch_size: int = 1000,
) -> DataFrame:
    """Write recipe suggestions to batch files, one message per person, and return each customer's mailing status.

    The status is the first match among ``bad_email``, ``no_recipe``, ``duplicate`` (the same person is mailed under a
    lower account id) and ``mail``. Messages are batched in order of email and customer id. In the current edition of
    ``output``, each batch is a single CSV file in ``batches/batch_no=<n>``, and the ``not_mailed`` table contains all
    other rows. The files are published only after they have been read back and found to match the messages exactly.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    Tables(spark, source).require(_SOURCE_TABLES)
    with edition(
        resolve_output_folder(spark, output, "mailing"),
        fingerprint(spark, source, _SOURCE_TABLES, batch_size),
    ) as folder:
        recipients = _with_status(
            report_recipe_suggestion(spark, source),
            duplicate_customer_groups(spark, source),
        )
        messages = with_row_number(
            recipients.filter("status = 'mail'"), ["email", "customer_id"], "number"
        ).withColumns(
            {
                "batch_no": F.expr(f"(number - 1) div {batch_size} + 1"),
                "line": (F.col("number") - 1) % batch_size + 1,
            }
        )
        not_mailed = write_once(
            recipients.filter("status != 'mail'"), folder, "not_mailed"
        )
        release(recipients)
        if (folder / "batches").exists():
            _verify_batches(folder / "batches", messages)
        else:
            with Scratch(spark, inside=folder) as scratch:
                _write_batches(messages, scratch / "batches")
                _verify_batches(scratch / "batches", messages)
                (scratch / "batches").rename(folder / "batches")
    all_customers = messages.unionByName(not_mailed, allowMissingColumns=True)
    return all_customers.select(
        "customer_id", "email", "recipe_name", "status", "batch_no"
    )


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read the messages in a batch folder, each with its ``batch_no`` and 1-based ``line`` within the batch."""
    schema = ", ".join(
        [
            "customer_id bigint",
            *(f"{name} string" for name in MESSAGE_COLUMNS[1:]),
            "batch_no bigint",
        ]
    )
    # Use a null sentinel that matches no real value; otherwise Spark also reads empty strings as null.
    df = spark.read.csv(
        path,
        schema,
        multiLine=True,
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )
    line_number = (
        F.row_number()
        .over(Window.partitionBy("batch_no").orderBy("line"))
        .cast("bigint")
    )
    return df.withColumn("line", F.monotonically_increasing_id()).withColumn(
        "line", line_number
    )


def _with_status(suggestions: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    is_valid_email = F.coalesce(
        F.col("email").rlike(_VALID_EMAIL_PATTERN), F.lit(False)
    )
    rejection_reason = F.when(~is_valid_email, "bad_email").when(
        F.col("recipe_name").isNull(), "no_recipe"
    )
    accounts = suggestions.withColumn(
        "email", normalize_search_term("email")
    ).withColumn("fault", rejection_reason)
    accounts = materialize(accounts.join(duplicate_groups, "customer_id"))
    accounts_with_mailed_id = with_group_totals(
        accounts,
        ["group_id"],
        mailed=F.expr("min(if(fault is null, customer_id, null))"),
    )
    status = F.expr(
        "coalesce(fault, if(customer_id = mailed, 'mail', 'duplicate')) as status"
    )
    recipients = materialize(accounts_with_mailed_id.select(*MESSAGE_COLUMNS, status))
    release(accounts)
    return recipients


def _write_batches(messages: DataFrame, target: Folder) -> None:
    sorted_messages = (
        messages.repartition("batch_no")
        .sortWithinPartitions("batch_no", "line")
        .select(*MESSAGE_COLUMNS, "batch_no")
    )
    sorted_messages.write.partitionBy("batch_no").option("maxRecordsPerFile", 0).csv(
        target.path, **_CSV_OPTIONS
    )


def _verify_batches(batch_folder: Folder, messages: DataFrame) -> None:
    written = read_batches(batch_folder.spark, batch_folder.path)
    signed_rows = written.withColumn("sign", F.lit(1)).union(
        messages.select(*written.columns, F.lit(-1))
    )
    if (
        not signed_rows.groupBy(*written.columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
        .isEmpty()
    ):
        raise RuntimeError(
            f"the files in {batch_folder.path} do not read back as the messages"
        )
