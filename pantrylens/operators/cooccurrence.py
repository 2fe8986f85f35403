"""Top-N item co-occurrence, ranked by the number of shared groups.

A self-join is quadratic in group size. Large groups, such as a kiosk session that has viewed the whole catalogue,
are therefore not expanded into item pairs. Three optimizations keep counts exact for any number of large groups:

* Items in exactly the same large groups form an equivalence class, so only classes are paired.
* A few seed pairs, plus the pairs from small groups, set a threshold for further candidates. Any that meets it shares
  one of the class's few smallest large groups, so only those are probed; to win a tie, it also needs a small enough id.
* Each class stores its large groups as a bitset, so one comparison counts 64 groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantrylens.operators.ranking import with_row_number, top_per_group
from pantrylens.operators.sliced import spread
from pantrylens.sources.scratch import materialize, materialize_with_metrics

_MIN_SHARED_GROUPS = 2
_MEMBERS_PER_BLOCK = 256

# If large groups outnumber the available bits, groups collide on a bit and more pairs need an exact count.
_MAX_BITSET_WORDS = 16


def find_top_cooccurring_items(
    memberships: DataFrame, n: int, long_group: int = 1000
) -> DataFrame:
    """Return the top ``n`` ``partner`` items per ``item``, with ``rank`` and ``shared`` group count (at least two).

    ``memberships`` has the columns ``group`` and ``item``. Ties go to the smaller partner.
    ``long_group`` is the size above which a group is treated as large; it does not affect the result.
    """
    memberships = materialize(memberships.distinct())
    group_sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    large_groups, metrics = materialize_with_metrics(
        group_sizes.filter(F.col("size") > long_group), groups=F.count("*")
    )

    small_memberships = spread(
        memberships.join(large_groups, "group", "left_anti"), "group"
    )
    pairs = _symmetrize_pairs(
        small_memberships.toDF("group", "low")
        .join(small_memberships.toDF("group", "high").hint("merge"), "group")
        .filter("low < high")
        .groupBy("low", "high")
        .agg(F.count("*").alias("shared"))
    )
    if metrics["groups"]:
        numbered_groups = with_row_number(
            large_groups, [F.desc("size"), "group"], "number"
        )
        pairs = _add_large_group_counts(
            pairs, memberships.join(numbered_groups, "group"), n
        )
    frequent_pairs = pairs.filter(F.col("shared") >= _MIN_SHARED_GROUPS)
    return top_per_group(frequent_pairs, ["item"], _partner_sort_order(), n, "rank")


def _symmetrize_pairs(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "stack(2, low, high, high, low) as (item, partner)", "shared"
    )


def _partner_sort_order() -> list[Column]:
    return [F.desc("shared"), F.asc("partner")]


def _add_large_group_counts(
    pairs: DataFrame, large_memberships: DataFrame, n: int
) -> DataFrame:
    """Return each item's top pairs with large-group counts added, plus candidates based on large groups alone."""
    groups = F.sort_array(F.collect_list("number")).alias("groups")
    items = with_row_number(
        large_memberships.groupBy("item").agg(groups), ["item"], "id"
    )
    overlap = F.coalesce(
        F.array_size(F.array_intersect("groups", "other_groups")), F.lit(0)
    )
    totals = (
        pairs.join(items.drop("id"), "item", "left")
        .join(items.drop("id").toDF("partner", "other_groups"), "partner", "left")
        .select("item", "partner", (F.col("shared") + overlap).alias("shared"))
    )
    top_pairs = materialize(
        top_per_group(totals, ["item"], _partner_sort_order(), n, "rank")
    )

    eligible = items.filter(F.size("groups") >= _MIN_SHARED_GROUPS)
    lower_bound = F.min(F.greatest("shared", F.lit(_MIN_SHARED_GROUPS))).alias("floor")
    item_cutoffs = eligible.join(top_pairs.filter(F.col("rank") == n), "item", "left")
    classes = materialize(
        item_cutoffs.groupBy("groups").agg(F.min("id").alias("class"), lower_bound)
    )
    members = eligible.join(classes, "groups").select("class", "item", "id")

    # Use n + 1 throughout, because an item appears among the top partners of its own class.
    top_members = materialize(
        top_per_group(members, ["class"], ["id"], n + 1).toDF("other", "partner", "id")
    )

    def get_top_partners(class_pairs: DataFrame) -> DataFrame:
        other_classes = classes.selectExpr("class as other", "groups as other_groups")
        scored = (
            class_pairs.join(classes, "class")
            .join(other_classes, "other")
            .withColumn("shared", overlap)
        )
        partners = (
            scored.filter("shared >= floor")
            .join(top_members, "other")
            .select("class", "partner", "id", "shared")
        )
        return top_per_group(partners, ["class"], _partner_sort_order(), n + 1, "rank")

    seed_cutoffs = get_top_partners(_get_seed_pairs(classes, 4 * (n + 1))).filter(
        F.col("rank") == n + 1
    )
    thresholds = classes.join(seed_cutoffs, "class", "left").selectExpr(
        "class", "groups", "nvl(shared, floor) as bar", "id"
    )
    top_partners = materialize(
        get_top_partners(
            _get_threshold_candidates(thresholds.withColumnRenamed("id", "last_tie"))
        )
    )
    candidates = (
        members.join(top_partners, "class")
        .filter("item != partner")
        .select("item", "partner", "shared")
    )
    return (
        top_pairs.drop("rank")
        .union(candidates)
        .groupBy("item", "partner")
        .agg(F.max("shared").alias("shared"))
    )


def _get_seed_pairs(classes: DataFrame, count: int) -> DataFrame:
    """Pair each ``class`` with itself and with the ``count`` classes in its smallest group that have the most groups."""
    entries = classes.selectExpr(
        "explode(groups) as number", "class as other", "size(groups) as size"
    )
    top_classes = materialize(
        top_per_group(entries, ["number"], [F.desc("size"), "other"], count)
    )
    seed_pairs = (
        classes.withColumn("number", F.element_at("groups", -1))
        .join(top_classes, "number")
        .filter("class != other")
    )
    return seed_pairs.select("class", "other").union(classes.select("class", "class"))


def _get_threshold_candidates(classes: DataFrame) -> DataFrame:
    """Pair each ``class`` with every ``other`` that may exceed the threshold ``bar``, or tie with an id <= ``last_tie``."""
    classes, max_ids = materialize_with_metrics(
        classes, group=F.max(F.array_max("groups")), of_classes=F.max("class")
    )
    num_words = min(((max_ids["group"] or 0) >> 6) + 1, _MAX_BITSET_WORDS)
    set_bit = "(bits, n) -> bits | shiftleft(1L, int(n % 64))"
    masks = [
        f"aggregate(filter(groups, n -> n div 64 % {num_words} = {word}), 0L, {set_bit})"
        for word in range(num_words)
    ]
    max_tie_id = F.coalesce("last_tie", F.lit(max_ids["of_classes"]))
    class_bitsets = classes.withColumns(
        {"masks": F.array(*map(F.expr, masks)), "last_tie": max_tie_id}
    )
    unshared_bits = " + ".join(
        f"bit_count(masks[{word}] & ~other_masks[{word}])" for word in range(num_words)
    )
    candidates = _meetings(class_bitsets, max_ids["of_classes"] or 1)
    return (
        candidates.filter(f"size - ({unshared_bits}) >= bar + int(other > last_tie)")
        .select("class", "other")
        .distinct()
    )


def _meetings(classes: DataFrame, last_class: int) -> DataFrame:
    """Join each class to the classes in the groups it probes. Each group is split into blocks by class id range.

    ``reach`` bounds the overlap: two classes whose smallest common group is the nth largest of either share at most n.
    """
    entries = classes.select(
        "*",
        F.size("groups").alias("size"),
        F.posexplode("groups").alias("larger", "number"),
    )
    entries = materialize(
        entries.withColumn("reach", F.col("larger") + 1)
        .filter("larger > 0")
        .drop("groups", "larger")
    )
    block_counts = entries.groupBy("number").agg(
        F.ceil(F.count("*") / _MEMBERS_PER_BLOCK).alias("blocks")
    )
    entries = entries.join(materialize(block_counts), "number")

    def block_expr(id_column: str) -> str:
        return f"({id_column} - 1) * blocks div {last_class}"

    probe_blocks = f"sequence(0L, least(if(reach = bar, {block_expr('last_tie')}, blocks), blocks - 1))"
    probes = entries.filter("reach >= bar").withColumn(
        "block", F.explode(F.expr(probe_blocks))
    )
    index = entries.selectExpr(
        "number",
        f"{block_expr('class')} as block",
        "class as other",
        "masks as other_masks",
    )
    return spread(probes, "number", "block").join(
        spread(index, "number", "block").hint("merge"), ["number", "block"]
    )
