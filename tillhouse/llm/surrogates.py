"""Pseudonymize personal data with keyed, realistic surrogates, using only DataFrame operations.

A surrogate preserves the kind and format of the original, and for names also the script and gender. It is
derived from the key, the entity and an attempt number, so all mentions of an entity in the corpus map to the
same surrogate. A global collision check increments the attempt whenever a surrogate equals another surrogate or
a real value. Only these few nonzero attempts are joined back to the texts, which are rewritten in their partitions.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    inline,
    lit,
    map_from_entries,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.entities import (
    GIVEN_NAME,
    format_surrogate,
    parse_entity,
    is_given_name,
    build_mention_pattern,
    generate_surrogate,
)
from tillhouse.llm.rows import (
    CountedTable,
    join_as_struct,
    bind_once,
    unique_column_name,
)
from tillhouse.operators.frames import WriteMetrics, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import Scratch, materialize

# After this many consecutive collisions, treat the format's value space as saturated and generate longer surrogates.
_ATTEMPTS_PER_LENGTH = 4
_MAX_ATTEMPTS = 64


def _surrogate(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    return generate_surrogate(
        kind, value, key, attempt, growth=(attempt / _ATTEMPTS_PER_LENGTH).cast("int")
    )


def _entity_id(kind: Column, value: Column) -> Column:
    return xxhash64(kind, value)


def _text_id(text: Column) -> Column:
    return sha2(text, 256)


def replace_personal_data(
    docs: DataFrame, key: str, report: str | None = None
) -> DataFrame:
    """Replace personal data in the `text` column with surrogates. See `entities` for the supported kinds.

    Distinct entities get distinct surrogates, and no surrogate equals a value detected in the corpus, except
    for given names, which are permuted among themselves. The result is deterministic for a given key and corpus.
    Texts are scanned in full regardless of length. Null and empty texts, texts without matches and all other
    columns, whatever their names, are unchanged. Duplicate rows are preserved, and empty input gives empty output.

    Args:
        key: Secret key. Anyone who has it, or can read the query plans, can verify guesses of the original values.
        report: Name of a column to add or replace, listing the `kind` and `surrogate` of each mention.
    """
    key = hashlib.sha256(key.encode()).hexdigest()
    text = col("text").cast("string")
    collisions_col, pattern_col, replacements_col = (
        unique_column_name(docs, name) for name in ("raised", "pattern", "swaps")
    )
    with Scratch(docs.sparkSession) as scratch:
        attempts = _collision_attempts_by_text(docs.select(text), key, scratch.keep)

    def replace_mention(mention: Column) -> Column:
        def build_replacement(entity: Column) -> Column:
            kind, value = entity["kind"], entity["value"]
            attempt = coalesce(
                try_element_at(
                    col(collisions_col)["attempts"], _entity_id(kind, value)
                ),
                lit(0),
            )
            surrogate = bind_once(
                attempt, lambda attempt_no: _surrogate(kind, value, key, attempt_no)
            )
            replacement = when(value.isNull(), mention).otherwise(
                bind_once(surrogate, lambda raw: format_surrogate(kind, mention, raw))
            )
            return struct(
                when(value.isNotNull(), kind).alias("kind"),
                replacement.alias("surrogate"),
            )

        return bind_once(parse_entity(mention), build_replacement)

    annotated = join_as_struct(
        docs, {"text_id": _text_id(text)}, attempts, collisions_col
    ).withColumn(pattern_col, build_mention_pattern(text))
    annotated = annotated.withColumn(
        replacements_col,
        transform(regexp_extract_all(text, col(pattern_col), 0), replace_mention),
    )
    segments = zip_with(
        split(text, col(pattern_col)),
        replacements_col,
        lambda prefix, repl: concat_ws("", prefix, repl["surrogate"]),
    )
    updates = {
        "text": when(size(replacements_col) > 0, array_join(segments, "")).otherwise(
            text
        )
    }
    if report:
        updates[report] = coalesce(
            F.filter(replacements_col, lambda repl: repl["kind"].isNotNull()), array()
        )
    return annotated.withColumns(updates).drop(
        *{collisions_col, pattern_col, replacements_col} - {report}
    )


def _collision_attempts_by_text(
    texts: DataFrame, key: str, persist: Callable
) -> CountedTable:
    """Return an `attempts` map for each text that mentions entities whose first surrogate collided.

    The returned count is the total number of map entries.
    """
    text = col("text")
    with_mentions = texts.select(
        text, regexp_extract_all(text, build_mention_pattern(text), 0).alias("mentions")
    )
    text_id = when(size("mentions") > 0, _text_id(text))
    keyed_mentions = bind_once(
        text_id,
        lambda id_col: transform(
            array_distinct("mentions"), lambda mention: struct(id_col, mention)
        ),
    )
    mentions = with_mentions.select(inline(keyed_mentions)).toDF("text_id", "mention")
    mentions = persist(
        mentions.select("text_id", parse_entity(col("mention")).alias("entity"))
    )
    mentions = (
        mentions.select("text_id", "entity.*")
        .dropna()
        .filter(col("kind") != GIVEN_NAME.name)
    )

    collisions = persist(
        _resolve_collisions(
            persist(mentions.select("kind", "value").distinct()), key, persist
        ).filter("attempt > 0")
    )
    entry = struct(_entity_id(col("kind"), col("value")), "attempt").alias("entry")
    entries = lookup_join(mentions, collisions, ["kind", "value"], "inner").select(
        "text_id", entry
    )
    attempts_by_text = entries.groupBy("text_id").agg(
        map_from_entries(collect_set("entry")).alias("attempts")
    )
    metrics = WriteMetrics(n_entries=F.sum(size("attempts")))
    return CountedTable(
        materialize(metrics.watch(attempts_by_text)), metrics["n_entries"]
    )


def _resolve_collisions(entities: DataFrame, key: str, persist: Callable) -> DataFrame:
    """Find the first `attempt` with a collision-free `surrogate` for each `kind` and `value`.

    Real values are reserved. If several entities generate the same surrogate in one attempt, the smallest `value` gets it.
    """
    surrogate = _surrogate(col("kind"), col("value"), key, col("attempt"))
    real_values = entities.select("kind", col("value").alias("surrogate"))
    pending, resolved = entities, []
    for attempt in range(_MAX_ATTEMPTS):
        candidates = persist(
            pending.withColumn("attempt", lit(attempt)).withColumn(
                "surrogate", surrogate
            )
        )
        reserved = union_all([real_values, *resolved]).withColumn("value", lit(""))
        owners = (
            union_all([candidates, reserved])
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("holder"))
        )
        is_assigned = (col("holder") == col("value")) & ~is_given_name(col("surrogate"))
        metrics = WriteMetrics(n_waiting=count_if(~col("granted")))
        results = persist(
            metrics.watch(
                candidates.join(owners, ["kind", "surrogate"]).withColumn(
                    "granted", is_assigned
                )
            )
        )
        resolved.append(results.filter("granted").select(*candidates.columns))
        if not metrics["n_waiting"]:
            return union_all(resolved)
        pending = results.filter("NOT granted").select(*entities.columns)
    raise RuntimeError(
        f"{metrics['n_waiting']} entities found no free surrogate in {_MAX_ATTEMPTS} attempts"
    )
