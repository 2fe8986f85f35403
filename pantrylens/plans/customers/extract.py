"""A pseudonymized extract for external analysts, with locations suppressed where they could identify a customer."""

from __future__ import annotations

import hmac
import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pantrylens.functions.pseudonyms import KEY_REDACTION_PATTERN, pseudonym
from pantrylens.operators.events import with_payload_fields
from pantrylens.operators.places import PLACE_KEYS, get_customer_places, get_place_names
from pantrylens.operators.ranking import top_per_group
from pantrylens.session import borrowed_setting
from pantrylens.sources import Source, Tables
from pantrylens.sources.editions import edition, fingerprint
from pantrylens.sources.folders import Folder
from pantrylens.sources.scratch import Scratch, materialize
from pantrylens.sources.sinks import OutputPath, resolve_output_folder, write_once

_SOURCE_TABLES = (
    "customer_data",
    "customer_address",
    "us_cities",
    "customer_survey",
    "website_activity",
)
_REDACTION_CONFIG_KEY = "spark.sql.redaction.string.regex"


def export_pseudonymous_extract(
    spark: SparkSession,
    source: Source,
    *,
    output: OutputPath = None,
    secret: str | None = None,
    min_customers: int = 10,
) -> DataFrame:
    """Export pseudonymized customers, survey answers and events, and return the private key table.

    A customer's home is their first address in a known place. Its city and state are published if at least
    ``min_customers`` share them. The remaining customers keep only their state, provided that together they meet the
    same threshold in that state. Rows with no matching customer are kept with a null pseudonym.

    The current edition of ``output`` contains ``extract``, with the shareable tables ``customers``, ``survey`` and
    ``events``, and a separate ``private/keys``. The extract is published only after its stored locations have been
    validated. The same ``secret`` produces the same pseudonyms in every run. If omitted, a random one-time secret is
    used so that extracts cannot be linked. The secret is never persisted, and is redacted from logged query plans.
    """
    secret = secrets.token_hex(32) if secret is None else str(secret)
    if not secret:
        raise ValueError("the secret must not be empty")
    tables = Tables(spark, source)
    tables.require(_SOURCE_TABLES)
    edition_name = fingerprint(
        spark,
        source,
        _SOURCE_TABLES,
        min_customers,
        hmac.digest(secret.encode(), b"edition", "sha256"),
    )
    redaction_regex = "|".join(
        filter(
            None, [KEY_REDACTION_PATTERN, spark.conf.get(_REDACTION_CONFIG_KEY, None)]
        )
    )
    with edition(
        resolve_output_folder(spark, output, "extract"), edition_name
    ) as folder, borrowed_setting(spark, _REDACTION_CONFIG_KEY, redaction_regex):
        customer_pseudonym = pseudonym("customer_id", "customer", secret).alias(
            "pseudonym"
        )
        customers = tables["customer_data"].select("customer_id", customer_pseudonym)
        customers = materialize(
            customers.join(
                _released_homes(tables, min_customers), "customer_id", "left"
            )
        )
        if not (folder / "extract").exists():
            with Scratch(spark, inside=folder) as scratch:
                _write_extract(tables, customers, secret, scratch / "extract")
                _validate_place_anonymity(
                    spark.read.parquet((scratch / "extract/customers").path),
                    min_customers,
                )
                (scratch / "extract").rename(folder / "extract")

        keys = customers.drop(*PLACE_KEYS).join(
            spark.read.parquet((folder / "extract/customers").path), "pseudonym"
        )
        count_columns = {"survey": "survey_rows", "events": "event_rows"}
        for table, column in count_columns.items():
            df = spark.read.parquet((folder / f"extract/{table}").path)
            keys = keys.join(
                df.groupBy("pseudonym").agg(F.count("*").alias(column)),
                "pseudonym",
                "left",
            )
        return write_once(
            keys.select(*customers.columns, *count_columns.values()).fillna(0),
            folder / "private",
            "keys",
        )


def _released_homes(tables: Tables, min_customers: int) -> DataFrame:
    """Return ``city`` and ``state`` for each ``customer_id`` with a home, suppressing values below the threshold."""
    known_addresses = get_customer_places(tables["customer_address"]).join(
        get_place_names(tables["us_cities"]), PLACE_KEYS, "left_semi"
    )
    first_addresses = top_per_group(known_addresses, ["customer_id"], ["address_id"])
    homes = materialize(
        first_addresses.join(tables["customer_data"], "customer_id", "left_semi")
    )

    meets_threshold = F.col("count") >= min_customers
    suppressed_count_in_state = F.sum(F.when(~meets_threshold, F.col("count"))).over(
        Window.partitionBy("state")
    )
    generalized_place = F.struct(
        F.when(meets_threshold, F.col("city")).alias("city"),
        F.when(
            meets_threshold | (suppressed_count_in_state >= min_customers),
            F.col("state"),
        ).alias("state"),
    )
    place_mapping = materialize(
        homes.groupBy(*PLACE_KEYS)
        .count()
        .select(*PLACE_KEYS, generalized_place.alias("told"))
    )
    return homes.join(place_mapping, PLACE_KEYS).select("customer_id", "told.*")


def _write_extract(
    tables: Tables, customers: DataFrame, secret: str, target: Folder
) -> None:
    pseudonym_map = customers.drop(*PLACE_KEYS)
    event_columns = ["day", "event", "recipe_id"]
    activity = with_payload_fields(tables["website_activity"], "event", "recipe_id")
    events = activity.select(
        "event_id", "customer_id", "session_id", *event_columns
    ).distinct()
    session_pseudonym = pseudonym("session_id", "session", secret).alias(
        "session_pseudonym"
    )
    answers = tables["customer_survey"].join(pseudonym_map, "customer_id", "left")
    extract_tables = {
        "customers": customers.drop("customer_id"),
        "survey": answers.select("pseudonym", "tag_id", "is_active"),
        "events": events.join(pseudonym_map, "customer_id", "left").select(
            "pseudonym", session_pseudonym, *event_columns
        ),
    }
    for name, df in extract_tables.items():
        # Source row order would leak the ids, so repartition and sort by the published columns only.
        df.hint("rebalance", *df.columns).sortWithinPartitions(
            *df.columns
        ).write.parquet((target / name).path)


def _validate_place_anonymity(customers: DataFrame, min_customers: int) -> None:
    place_counts = (
        customers.dropna(how="all", subset=PLACE_KEYS).groupBy(*PLACE_KEYS).count()
    )
    if not place_counts.filter(F.col("count") < min_customers).isEmpty():
        raise RuntimeError(
            f"the extract names a place of fewer than {min_customers} customers, and is withheld"
        )
