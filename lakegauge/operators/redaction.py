"""Redact tagged names from free text and measure how many remain exposed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.functions.arrays import bind_once
from lakegauge.functions.numbers import share


def redact_names(cells: DataFrame, tagged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace names in each cell's `value` with placeholders and add a `redacted_names` count.

    `tagged` holds the `tags` of cells that contain names; tags must be sorted by position and must
    not overlap. `keys` lists the columns that identify a cell. Placeholders such as `[PERSON 2]`
    are numbered per cell and entity type. Repeated names (case-insensitive) reuse the same number,
    which preserves references within a cell without linking cells. Null values remain null.
    """
    tags = F.coalesce("_tags", F.array())
    cells_with_tags = cells.join(
        tagged.select(*keys, F.col("tags").alias("_tags")), list(keys), "left"
    )
    redacted_cols = {
        "value": _replace_with_placeholders(F.col("value"), tags),
        "redacted_names": F.size(tags),
    }
    return cells_with_tags.withColumns(redacted_cols).drop("_tags")


def evaluate_redaction(
    tagged: DataFrame, ground_truth: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count fully redacted, partially redacted and missed ground-truth `marks` per entity type.

    A name is fully redacted if all of its characters are covered by tags of any type.
    """
    start = F.col("start_pos")
    length = F.length("name_text")

    def add_overlap(acc: Column, tag: Column) -> Column:
        end = F.least(start + length, _tag_end(tag))
        return acc + F.greatest(end - F.greatest(start, tag["start_pos"]), F.lit(0))

    annotations = ground_truth.select(*keys, "marks").join(
        tagged.select(*keys, "tags"), list(keys), "left"
    )
    covered_chars = F.zeroifnull(F.aggregate("tags", F.lit(0), add_overlap))
    annotations = annotations.select("tags", F.inline("marks")).withColumn(
        "covered", covered_chars
    )
    redacted_count, missed_count = (
        F.count_if(F.col("covered") == chars) for chars in (length, 0)
    )
    return annotations.groupBy("name_kind").agg(
        redacted_count.alias("hidden_names"),
        (F.count("*") - redacted_count - missed_count).alias("cut_names"),
        missed_count.alias("missed_names"),
        share(redacted_count, F.count("*")).alias("hidden_share"),
    )


def _replace_with_placeholders(text: Column, tags: Column) -> Column:
    def entity_key(tag: Column) -> Column:
        return F.struct(
            tag["name_kind"].alias("kind"), F.lower(tag["name_text"]).alias("name")
        )

    def prev_tag_end(index: Column) -> Column:
        return F.zeroifnull(_tag_end(F.get(tags, index - 1)))

    def redact_through_last_tag(entities: Column) -> Column:
        def redact_segment(tag: Column, index: Column) -> Column:
            entity = entity_key(tag)
            same_kind = F.filter(
                entities, lambda other: other["kind"] == entity["kind"]
            )
            prefix = F.substr(
                text, prev_tag_end(index) + 1, tag["start_pos"] - prev_tag_end(index)
            )
            return F.format_string(
                "%s[%s %d]", prefix, entity["kind"], F.array_position(same_kind, entity)
            )

        return F.array_join(F.transform(tags, redact_segment), "")

    redacted_prefix = bind_once(
        F.array_distinct(F.transform(tags, entity_key)), redact_through_last_tag
    )
    return F.concat(redacted_prefix, F.substr(text, prev_tag_end(F.size(tags)) + 1))


def _tag_end(tag: Column) -> Column:
    return tag["start_pos"] + F.length(tag["name_text"])
