"""Per-language Kneser-Ney models trained on all trusted text and stored as a sharded table.

Nothing is sampled or pruned, so the number of shards grows with the corpus. Counts propagate down
the bands: each shard merges its partial counts and sends the continuation counts of its suffixes
to the band below. Probabilities then propagate back up until every shard can score independently.
Only a bounded number of short word ids and a few sums per language are collected to the driver.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc

from muster.llm.arrays import HashIndex, from_binary, find_run_offsets, to_binary
from muster.llm.count_min import get_block_bytes
from muster.llm.kneser_ney import (
    COUNT_HISTOGRAM_LENGTH,
    NgramCounts,
    HigherOrderTables,
    SmoothingParams,
    compute_adjusted_counts,
    distinct,
    hash_ngrams,
    compute_count_histogram,
)
from muster.llm.ngram_shards import (
    Band,
    Layout,
    pack_matrix,
    extract_ngrams,
    unpack_matrix,
)
from muster.llm.text import (
    CHUNK_BYTES,
    limit_arrow_batch_bytes,
    chunk_slices,
    split_words,
    sanitize_text,
)
from muster.operators.merge import union_by_name
from muster.store.scratch import (
    materialize_for_join,
    materialize,
    scratch_path,
    scratch_scope,
    eager_shuffle_cleanup,
)

SHARD_KEY = ["lang", "band", "shard"]

# Each row is keyed by its target shard. Depending on its kind, it holds partial counts for that
# shard, the merged counts, or the probabilities of the suffixes that shard sent to the row's sender.
_PART = "part"
_COUNTS = "counts"
_CHANCES = "chances"
_SHARD_ROWS_SCHEMA = (
    "lang string, band bigint, shard bigint, kind string, data binary,"
    " from_band bigint, from_shard bigint"
)


@dataclass(frozen=True)
class LanguageModels:
    """Driver-side metadata for each language's model, plus the distributed ``shards`` table."""

    short_ids: Mapping[str, HashIndex]
    layouts: Mapping[str, Layout]
    smoothing: Mapping[str, SmoothingParams]
    shards: DataFrame
    shard_words: int


class Shard:
    """Probability tables for one shard above the unigram band. ``rows`` may be empty."""

    def __init__(
        self, rows: pa.Table, band: Band, layout: Layout, smoothing: SmoothingParams
    ):
        counts_by_order = _orders(_filter_by_kind(rows, _COUNTS), band, layout)
        suffixes, _ = _suffixes(counts_by_order)
        self._band = band
        self._orders = HigherOrderTables(counts_by_order, smoothing)
        self._suffixes = HashIndex(hash_ngrams(suffixes))
        self._chances = smoothing.word_chances(np.zeros(len(self._suffixes) + 1, int))
        suffix_probs, _ = from_binary(
            _filter_by_kind(rows, _CHANCES).sort_by("from_shard")["data"]
        )
        self._chances[layout.deal(band.below, suffixes).positions] = suffix_probs.view(
            np.float32
        )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last word given its context."""
        return self._orders.probabilities(ngrams, self._below(ngrams))

    def factors(self, ngrams: np.ndarray) -> np.ndarray:
        """Return one factor per n-gram. Across shards, a text's factors multiply to its probability.

        A factor is the ratio of this shard's probability to the lower-order probability. If the
        shard lacks the latter, it has not seen the n-gram and the ratio is the same for any value.
        A word's unigram probability is applied one position later, in the shard guaranteed to
        have it.
        """
        lower_order_probs = self._below(ngrams)
        ratios = (
            self._orders.probabilities(ngrams, lower_order_probs) / lower_order_probs
        )
        return (
            ratios * self._below(ngrams[:-1])
            if self._band.below is Band.WORDS
            else ratios
        )

    def _below(self, ngrams: np.ndarray) -> np.ndarray:
        return self._chances[
            self._suffixes.find(hash_ngrams(ngrams[1 - self._band.lowest :]))
        ]


def fit_language_models(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    shard_words: int = 500_000,
    max_short_ids: int = 250_000,
) -> LanguageModels:
    """Train on the full ``text`` of every row whose ``doc_id`` is in ``trusted``.

    Fits one model per ``lang``, treating null and empty as the same language and skipping languages
    with no trusted words. Case and punctuation are preserved. Unknown words get only the uniform
    smoothing mass. Duplicate rows count once per occurrence, null text is treated as empty, null
    ids are never trusted, and other columns are ignored.

    Each shard holds the n-grams of about ``shard_words`` trusted words. The ``max_short_ids`` most
    frequent words are shuffled as small integers instead of hashes. Both affect only performance.
    """
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of at least 2")
    spark = docs.sparkSession
    path = scratch_path(spark)
    with scratch_scope(spark), eager_shuffle_cleanup(spark), limit_arrow_batch_bytes(
        spark, get_block_bytes(spark)
    ):
        trusted_ids = materialize_for_join(trusted.select("doc_id").distinct())
        texts = (
            cast_documents(docs).join(trusted_ids, "doc_id", "left_semi").drop("doc_id")
        )
        short_ids, layouts = _plan_shard_layouts(
            texts, order, shard_words, max_short_ids
        )
        shard_counts = _count_sharded_ngrams(texts, short_ids, layouts)
        smoothing = _build_smoothing_params(shard_counts, order)
        _propagate_probabilities(
            shard_counts.drop("tallies"), layouts, smoothing
        ).write.parquet(path)
    shards = spark.read.schema(_SHARD_ROWS_SCHEMA).parquet(path)
    return LanguageModels(short_ids, layouts, smoothing, shards, shard_words)


def cast_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long, with sanitized ``lang`` and ``text`` columns."""
    text_cols = (sanitize_text(name).alias(name) for name in ("lang", "text"))
    return docs.select(col("doc_id").cast("long"), *text_cols)


def chunk_by_language(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield single-language chunks of whole rows, each with about ``chunk_bytes`` of text."""
    for batch in batches:
        for lang, row_indices in _group_by_language(batch["lang"]):
            for chunk in chunk_slices(batch["text"].take(row_indices), chunk_bytes):
                yield lang, batch.take(row_indices[chunk])


def get_shard_key(rows: pa.Table) -> tuple[str, Band, int]:
    """Return the language, band and shard number of rows that belong to one shard."""
    lang, band, shard = (rows[name][0].as_py() for name in SHARD_KEY)
    return lang, Band(band), shard


def _group_by_language(
    langs: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each language with its row indices in ascending order."""
    lang_ids = pc.index_in(langs, langs.unique()).to_numpy()
    sort_order = np.argsort(lang_ids, kind="stable")
    offsets = find_run_offsets(lang_ids[sort_order])
    for start, stop in zip(offsets, offsets[1:]):
        yield langs[sort_order[start]].as_py(), sort_order[start:stop]


def _plan_shard_layouts(
    texts: DataFrame, order: int, shard_words: int, max_short_ids: int
) -> tuple[dict[str, HashIndex], dict[str, Layout]]:
    """Plan each language's short ids and shard layout. Only words repeated in a chunk get an id."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in chunk_by_language(batches):
            hashes = split_words(rows["text"]).hashes().view(np.int64)
            words, counts = np.unique(hashes, return_counts=True)
            words = pa.array(words, mask=counts == 1)
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(counts)), "word": words, "uses": counts}
            )

    partial_counts = texts.mapInArrow(
        count_words, "lang string, word bigint, uses bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))
    )
    top_words = (
        word_counts.dropna()
        .orderBy(desc("uses"), "word", "lang")
        .limit(max_short_ids)
        .toArrow()
    )
    indices_by_lang = dict(_group_by_language(top_words["lang"]))
    short_ids = {}
    layouts = {}
    for lang, total_words in word_counts.groupBy("lang").sum("uses").collect():
        lang_words = top_words.take(indices_by_lang.get(lang, np.arange(0)))
        short_ids[lang] = HashIndex(lang_words["word"].to_numpy().view(np.uint64))
        layouts[lang] = Layout.sized_for(
            order, total_words, lang_words["uses"].to_numpy(), shard_words
        )
    return short_ids, layouts


def _count_sharded_ngrams(
    texts: DataFrame, short_ids: Mapping[str, HashIndex], layouts: Mapping[str, Layout]
) -> DataFrame:
    """Return each shard's counts and histograms, plus the partial counts sent to lower bands."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, rows in chunk_by_language(batches):
            if layout := layouts.get(lang):
                ngram_counts = distinct(
                    extract_ngrams(rows["text"], short_ids[lang], layout.order)[0]
                )
                for band in (Band.WHOLE, Band.LONGER):
                    yield from _parts(lang, layout, band, ngram_counts).to_batches()

    def merge_shard(partial_counts: pa.Table) -> pa.Table:
        return _merge(partial_counts, layouts)

    def aggregate_by_shard(partial_counts: DataFrame) -> DataFrame:
        schema = f"{_SHARD_ROWS_SCHEMA}, tallies array<bigint>"
        return materialize(
            partial_counts.groupBy(SHARD_KEY).applyInArrow(merge_shard, schema)
        )

    shard_counts = aggregate_by_shard(
        texts.mapInArrow(count_ngrams, _SHARD_ROWS_SCHEMA)
    )
    for band in (Band.PAIRS, Band.WORDS):
        shard_counts = union_by_name(
            [
                shard_counts,
                aggregate_by_shard(shard_counts.filter(col("band") == band.value)),
            ]
        )
    return shard_counts


def _merge(partial_counts: pa.Table, layouts: Mapping[str, Layout]) -> pa.Table:
    lang, band, shard = get_shard_key(partial_counts)
    layout = layouts[lang]
    counts_by_order = _orders(partial_counts, band, layout)
    histograms = np.zeros((layout.order, COUNT_HISTOGRAM_LENGTH), np.int64)
    for ngrams, counts in counts_by_order:
        histograms[len(ngrams) - 1] = compute_count_histogram(counts)

    # Sort by context so the stored counts compress well.
    matrix = np.vstack(counts_by_order[0])
    matrix = matrix.take(np.lexsort(matrix[: max(len(matrix) - 2, 1)]), axis=1)
    merged_row = _rows(
        lang,
        band,
        [shard],
        _COUNTS,
        pack_matrix(matrix, np.array([0, matrix.shape[1]])),
    )
    merged_row = merged_row.append_column("tallies", pa.array([histograms.ravel()]))
    if band is Band.WORDS:
        return merged_row
    suffix_rows = _parts(
        lang, layout, band.below, _suffixes(counts_by_order), (band, shard)
    )
    return pa.concat_tables([merged_row, suffix_rows], promote_options="default")


def _build_smoothing_params(
    shard_counts: DataFrame, order: int
) -> dict[str, SmoothingParams]:
    sums = (F.sum(col("tallies")[i]) for i in range(order * COUNT_HISTOGRAM_LENGTH))
    lang_histograms = shard_counts.groupBy("lang").agg(array(*sums)).collect()
    return {
        lang: SmoothingParams(np.reshape(histograms, (order, -1)))
        for lang, histograms in lang_histograms
    }


def _propagate_probabilities(
    rows: DataFrame,
    layouts: Mapping[str, Layout],
    smoothing: Mapping[str, SmoothingParams],
) -> DataFrame:
    """Return the rows needed for scoring: merged counts and lower-band suffix probabilities."""

    def compute_probabilities(shard_rows: pa.Table) -> pa.Table:
        lang = shard_rows["lang"][0].as_py()
        return _compute_shard_probabilities(shard_rows, layouts[lang], smoothing[lang])

    for band in (Band.WORDS, Band.PAIRS):
        by_shard = rows.filter(col("band") == band.value).groupBy(SHARD_KEY)
        rows = union_by_name(
            [
                rows,
                materialize(
                    by_shard.applyInArrow(compute_probabilities, _SHARD_ROWS_SCHEMA)
                ),
            ]
        )
    return rows.filter((col("kind") != _PART) & (col("band") != Band.WORDS.value))


def _compute_shard_probabilities(
    rows: pa.Table, layout: Layout, smoothing: SmoothingParams
) -> pa.Table:
    """Return the n-gram probabilities for each partial-count row, in order, keyed by its sender."""
    lang, band, shard = get_shard_key(rows)
    partial_counts = _filter_by_kind(rows, _PART)
    matrix, offsets = unpack_matrix(partial_counts["data"], layout.highest(band) + 1)
    if band is Band.WORDS:
        _, word_indices = np.unique(matrix[0], return_inverse=True)
        probs = smoothing.word_chances(
            np.bincount(word_indices, matrix[1]).astype(np.int64)
        )[word_indices]
    else:
        probs = Shard(rows, band, layout, smoothing).probabilities(matrix[:-1])
    data = to_binary(probs.astype(np.float32), offsets)
    senders = (
        partial_counts["from_band"].to_numpy(),
        partial_counts["from_shard"].to_numpy(),
    )
    return _rows(lang, *senders, _CHANCES, data, (band, shard))


def _filter_by_kind(rows: pa.Table, kind: str) -> pa.Table:
    return rows.filter(pc.equal(rows["kind"], kind))


def _orders(rows: pa.Table, band: Band, layout: Layout) -> list[NgramCounts]:
    matrix, _ = unpack_matrix(rows["data"], layout.highest(band) + 1)
    return compute_adjusted_counts(matrix[:-1], matrix[-1], band.lowest)


def _suffixes(counts_by_order: list[NgramCounts]) -> NgramCounts:
    """Return the next lower order's continuation counts. Bigrams add first words with count 0."""
    lowest_ngrams, _ = counts_by_order[-1]
    if len(lowest_ngrams) > 2:
        return distinct(lowest_ngrams[1:])
    first_words = np.unique(lowest_ngrams[0])
    counts = np.repeat([0, 1], [len(first_words), lowest_ngrams.shape[1]])
    return distinct(np.concatenate([first_words, lowest_ngrams[1]])[None], counts)


def _parts(
    lang: str,
    layout: Layout,
    band: Band,
    ngram_counts: NgramCounts,
    sender: tuple[int, int] = (-1, -1),
) -> pa.Table:
    assignment = layout.deal(band, ngram_counts[0])
    return _rows(
        lang,
        band,
        assignment.shards,
        _PART,
        assignment.packed(np.vstack(ngram_counts)),
        sender,
    )


def _rows(
    lang: str,
    band: int | np.ndarray,
    shards: list[int] | np.ndarray,
    kind: str,
    data: pa.Array,
    sender: tuple[int, int] = (-1, -1),
) -> pa.Table:
    return pa.table(
        {
            "lang": pa.repeat(lang, len(data)),
            "band": np.full(len(data), band, np.int64),
            "shard": shards,
            "kind": pa.repeat(kind, len(data)),
            "data": data,
            "from_band": np.full(len(data), sender[0], np.int64),
            "from_shard": np.full(len(data), sender[1], np.int64),
        }
    )
