"""Pseudonymise personal data (PII) with keyed surrogates of the same type, so that texts still read naturally.

Each distinct entity in the corpus gets one surrogate, generated from its keyed hash. A candidate that collides with a
real entity or another entity's surrogate is rejected and regenerated. The mapping is therefore one-to-one and
consistent within and across documents.
"""

from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    inline_outer,
    lit,
    make_valid_utf8,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from echosift.llm.batches import apply_text_udf, sanitized_text
from echosift.llm.documents import KEY, key_columns, with_document_key, unpack_with_text
from echosift.llm.entities import (
    MENTION_PREFILTER,
    Mention,
    find_mentions,
    invent,
    remove_overlaps,
    format_surrogate,
)
from echosift.llm.people import find_names
from echosift.operators.skew import group_join
from echosift.session import materialize_as_table

MAX_ATTEMPTS = 64
MAX_BROADCAST_BYTES = 16 << 20

_ENTITY_KEY = ["kind", "value"]
_BYTES_PER_EDIT = 96
_SPAN_FIELDS = [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]
_MENTIONS_TYPE = pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.string())]))
_REWRITTEN_TYPE = pa.struct(
    [("text", pa.string()), ("spans", pa.list_(pa.struct(_SPAN_FIELDS)))]
)


def replace_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Return each row's ``doc_id``, rewritten ``text``, ``n_entities`` and surrogate ``spans`` in the rewritten text.

    Replaces names, e-mail and IP addresses, phone, card, account and social security numbers, and credentials.
    Names keep their gender, script and case, numbers keep their punctuation, and check digits are valid. Name detection
    uses `find_names`, so names in uncased scripts and names that only appear on their own are not replaced.

    The same ``key`` produces the same surrogates across corpora, except on collisions. If omitted, the key is derived
    from the original texts, so reproducing the result requires access to them.

    Texts are scanned in full. Those without personal data, including null and empty texts, are left unchanged.
    Duplicate rows get identical results. Other columns are ignored, and empty input returns an empty result.
    """
    spans = coalesce("spans", array())
    return _rewrite_documents(docs, key).select(
        "row.doc_id",
        "text",
        size(spans).cast("long").alias("n_entities"),
        spans.alias("spans"),
    )


def pseudonymise(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Rewrite ``text`` as in `replace_personal_data`, preserving all other columns."""
    return unpack_with_text(_rewrite_documents(docs, key))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct ``kind`` and ``value`` a unique ``surrogate`` that does not match any real value.

    Collisions go to the entity that sorts first. Raises ``ValueError`` if a format has too few values for its entities.
    """
    pending = materialize_as_table(entities.select(*_ENTITY_KEY).distinct())
    reserved = pending.select(col("value").alias("surrogate"))
    assigned = []
    for attempt in range(MAX_ATTEMPTS):
        candidate = apply_text_udf(
            partial(_generate_surrogates, key=key.encode(), attempt=attempt),
            "string",
            col("value"),
            col("kind"),
        )
        candidates = (
            pending.withColumn("surrogate", candidate)
            .groupBy("surrogate")
            .agg(F.min(struct(*_ENTITY_KEY)).alias("by"))
        )
        assigned.append(
            materialize_as_table(
                candidates.join(reserved, "surrogate", "left_anti").select(
                    "by.*", "surrogate"
                )
            )
        )
        if assigned[-1].count() == pending.count():
            return reduce(DataFrame.unionByName, assigned)
        reserved = reserved.unionByName(assigned[-1].select("surrogate"))
        pending = materialize_as_table(
            pending.join(assigned[-1], _ENTITY_KEY, "left_anti")
        )
    raise ValueError(
        f"Entities of the kind {pending.first().kind} have used up the values of their format."
    )


def _rewrite_documents(docs: DataFrame, key: str | None) -> DataFrame:
    mentions_col = apply_text_udf(
        _find_mentions_batch,
        "array<struct<start long, end long, kind string, value string>>",
        sanitized_text(),
    )
    mentions = docs.select(*key_columns(), mentions_col.alias("found")).select(
        *KEY, inline_outer("found")
    )
    mentions = materialize_as_table(
        mentions.filter("kind IS NOT NULL").unionByName(find_names(docs))
    )
    replacements = group_join(
        mentions,
        assign_surrogates(mentions, _derive_key(mentions) if key is None else key),
        _ENTITY_KEY,
    )
    edit = struct("start", "end", "kind", "value", "surrogate")
    edits = replacements.groupBy(*KEY).agg(sort_array(collect_set(edit)).alias("edits"))
    if (
        mentions.agg(F.sum(2 * octet_length("value") + _BYTES_PER_EDIT)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        edits = broadcast(edits)
    text_to_edit = when(col("edits").isNotNull(), make_valid_utf8("row.text"))
    result_type = "text string, spans array<struct<start long, end long, kind string>>"
    rewritten = apply_text_udf(_rewrite_texts, result_type, text_to_edit, col("edits"))
    rewritten_docs = (
        with_document_key(docs).join(edits, KEY, "left").withColumn("new", rewritten)
    )
    return rewritten_docs.select(
        "row", coalesce("new.text", "row.text").alias("text"), "new.spans"
    )


def _derive_key(mentions: DataFrame) -> str:
    digests = mentions.select("digest").distinct()
    return str(
        tuple(
            digests.agg(
                *(bit_xor(xxhash64("digest", lit(salt))) for salt in range(4))
            ).first()
        )
    )


def _find_mentions_batch(texts: pa.Array) -> pa.Array:
    flagged_texts = zip(
        texts, pc.match_substring_regex(texts, MENTION_PREFILTER).to_pylist()
    )
    return pa.array(
        [
            find_mentions(text.as_py()) if is_candidate else []
            for text, is_candidate in flagged_texts
        ],
        _MENTIONS_TYPE,
    )


def _generate_surrogates(
    values: pa.Array, kinds: pa.Array, key: bytes, attempt: int
) -> pa.Array:
    return pa.array(
        [
            invent(key, kind, value, attempt)
            for kind, value in zip(kinds.to_pylist(), values.to_pylist())
        ]
    )


def _rewrite_texts(texts: pa.Array, edits: pa.Array) -> pa.Array:
    return pa.array(
        [
            text and _apply(text, text_edits)
            for text, text_edits in zip(texts.to_pylist(), edits.to_pylist())
        ],
        _REWRITTEN_TYPE,
    )


def _apply(text: str, edits: list[dict]) -> tuple[str, list[tuple[int, int, str]]]:
    segments, spans, cursor, shift = [], [], 0, 0
    surrogates = {
        Mention(*map(edit.get, Mention._fields)): edit["surrogate"] for edit in edits
    }
    for mention in remove_overlaps(surrogates):
        start, end, kind, value = mention
        replacement = format_surrogate(
            text[start:end], kind, surrogates[mention], value
        )
        segments += [text[cursor:start], replacement]
        spans.append((start + shift, start + shift + len(replacement), kind))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join([*segments, text[cursor:]]), spans
