"""Replacing personal data by surrogates, with built-in functions only.

Every different entity of the corpus gets one surrogate, so that all its mentions still agree, within a
document and across documents. Surrogates are checked against each other and against the real entities,
and those that collide are drawn again, so that different entities stay different.

Only the documents that mention something are stored and shuffled. The others are read a second time
and pass straight through.
"""

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    concat_ws,
    length,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from shelfcast.llm import entities
from shelfcast.llm.surrogates import (
    SurrogateGenerator,
    given_name_surrogate,
    apply_mention_format,
)
from shelfcast.llm.workers import unique_column_name
from shelfcast.operators.joins import lookup_join
from shelfcast.sources.workspace import materialize

_REPLACEMENTS_SCHEMA = "array<struct<kind: string, surrogate: string>>"


def with_surrogates(
    docs: DataFrame, key: str, max_attempts: int = 12, name: str = "replacements"
) -> DataFrame:
    """Replace the entities in ``text``, and add the list of each replacement's ``kind`` and ``surrogate``.

    Entities are street, e-mail and IP addresses, phone, card, social security and bank account numbers, access
    keys and passwords, and the people whom a text names in full or with a title. A surrogate keeps the
    format and the script, and a name its gender. The same key gives the same surrogates; whoever has it,
    or the query plan that holds its digest, can test guesses.

    Every row stays, repeated rows and null ids included. Texts without entities, null and empty ones
    among them, are unchanged and have an empty list. Other columns stay, except one of that name.
    """
    docs = docs.withColumn("text", col("text").cast("string"))
    text, names = col("text"), col("names")
    marked = materialize(
        docs.filter(entities.has_entity(text)).select(
            monotonically_increasing_id().alias("number"),
            struct("*").alias("row"),
            entities.extract_person_names(text).alias("names"),
        )
    )
    mentions = materialize(_extract_mentions(marked))
    table = build_surrogate_table(mentions, key, max_attempts)
    written = apply_mention_format(col("mention"), col("kind"), col("surrogate")).alias(
        "surrogate"
    )
    edits = (
        lookup_join(mentions, table, ["kind", "value"])
        .groupBy("number")
        .agg(sort_array(collect_list(struct("place", "kind", written))).alias("edits"))
    )

    gaps = split("row.text", entities.build_mention_pattern(names))
    spliced = array_join(
        zip_with(
            gaps, "edits", lambda gap, edit: concat_ws("", gap, edit["surrogate"])
        ),
        "",
    )
    listed = unique_column_name(docs)
    changed = marked.join(edits, "number", "left").withColumn(
        "edits", coalesce("edits", array())
    )
    changed = changed.select(
        col("row").withField("text", spliced).alias("row"),
        transform("edits", lambda edit: edit.dropFields("place")).alias(listed),
    ).select("row.*", listed)
    unchanged = docs.filter(~entities.has_entity(text)).withColumn(
        listed, array().cast(_REPLACEMENTS_SCHEMA)
    )
    return unchanged.union(changed).withColumn(name, col(listed)).drop(listed)


def pseudonymise(docs: DataFrame, key: str, **settings) -> DataFrame:
    """The rows with the text that ``with_surrogates`` gives them. An ``n_chars`` column follows a changed text."""
    listed = unique_column_name(docs, "replacements")
    rows = with_surrogates(docs, key, name=listed, **settings)
    if "n_chars" in docs.columns:
        rows = rows.withColumn(
            "n_chars", when(size(listed) > 0, length("text")).otherwise(col("n_chars"))
        )
    return rows.drop(listed)


def build_surrogate_table(
    mentions: DataFrame, key: str, max_attempts: int
) -> DataFrame:
    """A different ``surrogate`` for each different ``kind`` and ``value``.

    A draw fails if it is a real value, is already given away, or is also drawn by a smaller value.
    After ``max_attempts`` failures, which takes a nearly exhausted format, a placeholder is used.
    """
    key = hashlib.sha256(key.encode()).hexdigest()
    values = mentions.select("kind", "value").distinct()
    is_given = col("kind") == "given_name"
    settled = [
        values.filter(is_given).withColumn(
            "surrogate", given_name_surrogate(col("value"), key)
        )
    ]
    pending = values.filter(~is_given)
    taken = values.toDF("kind", "surrogate")
    claim = ["kind", "surrogate"]
    for attempt in range(max_attempts):
        drawn = materialize(
            pending.withColumn(
                "surrogate", SurrogateGenerator(key, attempt).surrogate()
            )
        )
        rivals = drawn.unionByName(
            taken.join(drawn, claim, "left_semi"), allowMissingColumns=True
        )
        wins = (
            row_number().over(
                Window.partitionBy(*claim).orderBy(asc_nulls_first("value"))
            )
            == 1
        )
        outcome = materialize(rivals.withColumn("wins", wins).dropna(subset="value"))
        settled.append(outcome.filter("wins").drop("wins"))
        pending = outcome.filter("NOT wins").select("kind", "value")
        taken = taken.union(settled[-1].select(*claim))
        if pending.isEmpty():
            break
    else:
        settled.append(
            pending.withColumn(
                "surrogate", SurrogateGenerator(key, max_attempts).placeholder()
            )
        )
    return reduce(lambda both, more: both.unionByName(more), settled)


def _extract_mentions(marked: DataFrame) -> DataFrame:
    """Each row's mentions by ``place``, with the ``kind`` and ``value`` of their entities."""
    found = regexp_extract_all(
        "row.text", entities.build_mention_pattern(col("names")), 0
    )
    mention, name = col("mention"), col("name")
    return (
        marked.select("number", "names", posexplode(found).alias("place", "mention"))
        .withColumn("name", entities.resolve_person_name(mention, col("names")))
        .withColumn("kind", entities.classify_mention(mention, name))
        .select(
            "number",
            "place",
            "mention",
            "kind",
            entities.normalize_mention(mention, name, col("kind")).alias("value"),
        )
    )
