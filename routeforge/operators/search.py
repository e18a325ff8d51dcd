"""Full-text search as batch jobs: a postings index, all-terms matching with
prefix terms, and field-weighted BM25 ranking.

Tokens are maximal runs of Unicode letters and digits, lower-cased with
Latin diacritics removed. A prefix term matches every indexed term that
starts with it and counts as one term. Prefix expansion joins the query
terms to the vocabulary on their first one or two characters, so no
nested-loop join is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routeforge.functions.text import TOKEN_RE, fold_term, has_cjk, segment_cjk, tokens
from routeforge.session import materialize

DEFAULT_WEIGHTS = {"code": 8.0, "en": 4.0, "tc": 2.0, "sc": 2.0}

# Documents (without and with scores) and requests that one task holds or answers, which bound its memory. Ranking
# takes larger blocks, since each block sends its best documents on.
BLOCK_DOCS = {False: 100_000, True: 400_000}
PART_REQUESTS = 50_000
BATCH_MATCHES = 1_000_000


def build_postings(docs: DataFrame, doc_id: str, fields: list[str]) -> DataFrame:
    """One row per term, document and field with tf and ascending positions."""
    per_field = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields])).alias("x"),
    )
    toks = per_field.select("doc_id", "x.field", F.posexplode(tokens("x.text")).alias("pos", "tok"))
    return toks.groupBy(fold_term("tok").alias("term"), "doc_id", "field").agg(
        F.count(F.lit(1)).cast("int").alias("tf"),
        F.array_sort(F.collect_list(F.col("pos").cast("int"))).alias("positions"),
    )


def doc_lengths(docs: DataFrame, doc_id: str, fields: list[str]) -> DataFrame:
    """Unweighted token count over all fields per document."""
    total = None
    for f in fields:
        n = F.size(tokens(f))
        total = n if total is None else total + n
    return docs.select(F.col(doc_id).alias("doc_id"), total.cast("bigint").alias("doc_len"))


def query_terms(requests: DataFrame, request_id: str = "request_id", text: str = "query_text") -> DataFrame:
    """(request_id, term_no, term, is_prefix) of each request; CJK text is segmented first."""
    t = F.when(has_cjk(text), segment_cjk(text)).otherwise(F.col(text))
    matches = F.regexp_extract_all(F.coalesce(t, F.lit("")), F.lit(f"({TOKEN_RE})(\\*?)"), F.lit(0))
    q = requests.where(F.col(text).isNotNull()).select(
        F.col(request_id).alias("request_id"), F.posexplode(matches).alias("term_no", "m")
    )
    return q.select(
        "request_id", "term_no",
        fold_term(F.regexp_replace("m", r"\*$", "")).alias("term"),
        F.col("m").endswith("*").alias("is_prefix"),
    )


def _prefix_key(c):
    return F.when(F.length(c) >= 2, F.substring(c, 1, 2)).otherwise(F.substring(c, 1, 1))


def expand_terms(qterms: DataFrame, postings: DataFrame) -> DataFrame:
    """Map each distinct (term, is_prefix) to the indexed terms it covers."""
    distinct_q = qterms.select(F.col("term").alias("qterm"), "is_prefix").distinct()
    vocab = postings.select("term").distinct()
    exact = distinct_q.where(~F.col("is_prefix")).join(
        vocab, F.col("qterm") == F.col("term")
    )
    vkeys = vocab.select(
        "term", F.explode(F.array_distinct(F.array(F.substring("term", 1, 1), F.substring("term", 1, 2)))).alias("k")
    )
    pre = distinct_q.where(F.col("is_prefix")).withColumn("k", _prefix_key(F.col("qterm")))
    prefix = pre.join(vkeys, "k").where(F.col("term").startswith(F.col("qterm"))).drop("k")
    return exact.select("qterm", "is_prefix", "term").unionByName(prefix.select("qterm", "is_prefix", "term"))


def term_hits(qterms: DataFrame, postings: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Per query term and document that holds it: the frequency ``f``, weighted by field."""
    w = F.lit(0.0)
    for field, weight in weights.items():
        w = F.when(F.col("field") == field, F.lit(float(weight))).otherwise(w)
    return expand_terms(qterms, postings).join(postings, "term").groupBy("qterm", "is_prefix", "doc_id").agg(F.sum(w * F.col("tf")).alias("f"))


def _holding_all(keys: list[str], postings: dict) -> np.ndarray | None:
    """The documents that hold every term, ascending."""
    lists = [postings.get(key) for key in keys]
    if not lists or any(found is None for found in lists):
        return None
    first, *others = sorted((docs for docs, _ in lists), key=len)
    for docs in others:
        at = np.searchsorted(docs, first)
        first = first[docs[np.minimum(at, len(docs) - 1)] == first]
    return first


def _best(scores: np.ndarray, k: int | None, best_first: bool) -> np.ndarray | slice:
    """Where the ``k`` best scores lie; of equal scores the first ones."""
    if k is None or len(scores) <= k:
        return slice(None)
    order = scores if best_first else -scores
    last = np.partition(order, k - 1)[k - 1]
    better = np.flatnonzero(order < last)
    return np.concatenate([better, np.flatnonzero(order == last)[:k - len(better)]])


def _answer(score: bool, k: int | None, best_first: bool):
    """Answers the requests of one group from the postings of its documents, which come first."""

    def packed(ids: pa.Array, rows: list[int], docs: list, scores: list) -> pa.RecordBatch:
        ends = np.cumsum([0, *map(len, docs)], dtype=np.int32)
        lists = [pa.ListArray.from_arrays(ends, np.concatenate(x)) for x in (docs, scores) if x]
        return pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), *lists], ["request_id", "docs", "scores"][:1 + len(lists)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings: dict[str, tuple] = {}
        for batch in batches:
            ids, docs, adds = batch["request_id"], batch["docs"], batch["adds"]
            ends, doc_ids, parts = docs.offsets.to_numpy(), docs.values.to_numpy(), adds.values.to_numpy(zero_copy_only=False)
            n_postings, held = len(docs) - docs.null_count, 0
            rows, found, scores = [], [], []
            for i, keys in enumerate(batch["keys"].to_pylist()):
                if i < n_postings:
                    span = slice(ends[i], ends[i + 1])
                    postings[keys[0]] = doc_ids[span], parts[span]
                    continue
                match = _holding_all(keys, postings)
                if match is None or not len(match):
                    continue
                if score:
                    # Added in the order of the request's terms, so the score doesn't depend on the order of rows.
                    total = np.zeros(len(match))
                    for key in keys:
                        held_by, part = postings[key]
                        total += part[np.searchsorted(held_by, match)]
                    best = _best(-total, k, best_first)
                    match, total = match[best], -total[best]
                    scores.append(total)
                rows.append(i)
                found.append(match)
                held += len(match)
                if held > BATCH_MATCHES:
                    yield packed(ids, rows, found, scores)
                    rows, found, scores, held = [], [], [], 0
            if rows:
                yield packed(ids, rows, found, scores)

    return run


def _match(
    requests: DataFrame, postings: DataFrame, docs: DataFrame, lengths: DataFrame, weights: dict[str, float],
    k: int | None, best_first: bool, score: bool,
) -> DataFrame:
    """Documents that hold all terms of a request, with their scores; at least the ``k`` best of each request.

    Documents of one kind are dealt into blocks and requests into parts. Each
    group of a block and a part is answered by one task, which holds the
    postings of its block and reads its requests one after another. So no
    pair of a request and a document is shuffled before it is known to match,
    and with ``k`` only the best of a block are.
    """
    spark = docs.sparkSession
    qt = query_terms(requests).withColumn("key", F.concat("term", F.when(F.col("is_prefix"), "*").otherwise("")))
    asked = materialize(qt.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("term_no", "key"))).alias("terms")  # bounded by the words of one request
    ).join(requests.select("request_id", F.col("kind").alias("_kind")), "request_id").select("request_id", "_kind", F.col("terms.key").alias("keys")))
    parts = asked.count() // PART_REQUESTS + 1

    # Documents are of a few kinds.
    size, first, kinds, n_docs = BLOCK_DOCS[score], 0, [], 0
    for kind, n in docs.groupBy("kind").count().collect():
        kinds.append((kind, first, n // size + 1))
        first, n_docs = first + n // size + 1, n_docs + n
    blocks = F.broadcast(spark.createDataFrame(kinds, "_of string, first int, blocks int"))
    block = (F.col("first") + F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).alias("block")
    placed = docs.join(blocks, F.col("kind").eqNullSafe(F.col("_of"))).select("doc_id", block)

    hits = term_hits(qt, postings, weights).withColumn("key", F.concat("qterm", F.when(F.col("is_prefix"), "*").otherwise("")))
    entry, adds = [F.col("doc_id")], F.lit(None).cast("array<double>")
    if score:
        hits = materialize(hits)
        found_in = hits.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
        avg_len = lengths.agg(F.avg("doc_len")).first()[0] or 0.0
        idf = F.log((F.lit(n_docs) - F.col("n") + 0.5) / (F.col("n") + 0.5))
        idf = F.when(idf > 0, idf).otherwise(F.lit(1e-6))
        norm = F.lit(1.2) * (F.lit(0.25) + F.lit(0.75) * F.col("doc_len") / F.lit(float(avg_len) if avg_len else 1.0))
        entry, adds = [*entry, (idf * F.col("f") * 2.2 / (F.col("f") + norm)).alias("c")], F.col("found.c")
        hits = hits.join(found_in, "key").join(lengths, "doc_id")
    found = hits.join(placed, "doc_id").groupBy("block", "key").agg(
        F.sort_array(F.collect_list(F.struct(*entry))).alias("found")  # bounded by the documents of a block
    )
    group = (F.col("block") * parts + F.col("part")).cast("int").alias("group")
    held = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(
        group, F.lit(None).cast(requests.schema["request_id"].dataType).alias("request_id"), F.array("key").alias("keys"),
        F.col("found.doc_id").alias("docs"), adds.alias("adds"),
    )
    own_blocks = F.when(F.col("_of").isNotNull(), F.sequence("first", F.expr("first + blocks - 1")))
    every_block = F.sequence(F.lit(0), F.lit(max(first, 1) - 1))
    sent = asked.join(blocks, F.col("_kind") == F.col("_of"), "left").select(
        "request_id", "keys", F.pmod(F.xxhash64("request_id"), F.lit(parts)).alias("part"),
        F.explode(F.when(F.col("_kind").isNull(), every_block).otherwise(own_blocks)).alias("block"),
    ).select(group, "request_id", "keys", F.lit(None).cast("array<bigint>").alias("docs"), F.lit(None).cast("array<double>").alias("adds"))
    groups = held.unionByName(sent).repartitionById(max(first * parts, 1), F.col("group")).sortWithinPartitions(F.col("docs").isNull())
    kind_of_id = requests.schema["request_id"].dataType.simpleString()
    answers = groups.mapInArrow(
        _answer(score, k, best_first), f"request_id {kind_of_id}, docs array<bigint>" + (", scores array<double>" if score else "")
    )
    if not score:
        return answers.select("request_id", F.explode("docs").alias("doc_id"))
    return answers.select("request_id", F.explode(F.arrays_zip("docs", "scores")).alias("m")).select(
        "request_id", F.col("m.docs").alias("doc_id"), F.col("m.scores").alias("score")
    )


def search(
    requests: DataFrame, postings: DataFrame, docs: DataFrame, lengths: DataFrame,
    weights: dict[str, float] | None = None, k: int | None = 100, best_first: bool = True,
    score: bool = True,
) -> DataFrame:
    """Match (and rank) documents for text requests.

    ``requests`` has request_id, query_text and kind; ``docs`` has doc_id
    and kind. Returns request_id, doc_id (and the documents' columns, score
    and rank when scoring). Requests of the same text and kind are ranked
    once.
    """
    weights = weights or DEFAULT_WEIGHTS
    if not score:
        return _match(requests, postings, docs, lengths, weights, None, best_first, score=False)
    requests = requests.withColumn("asked", F.struct("query_text", "kind"))
    texts = materialize(requests.groupBy("asked").agg(F.min("request_id").alias("text_id")))
    matched = _match(
        texts.select(F.col("text_id").alias("request_id"), "asked.*"), postings, docs, lengths, weights,
        None if k is None else max(k, 1), best_first, score=True,
    ).withColumnRenamed("request_id", "text_id")
    order = F.col("score").asc() if best_first else F.col("score").desc()
    w = Window.partitionBy("text_id").orderBy(order, F.col("doc_id").asc())
    ranked = matched.withColumn("rank", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    askers = requests.join(texts, "asked").select("request_id", "text_id")
    return askers.join(ranked, "text_id").drop("text_id").join(docs, "doc_id")
