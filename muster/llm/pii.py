"""PII detection and redaction using patterns and a skip-chain conditional random field (CRF).

Validated patterns match email addresses, IP addresses, card numbers and phone numbers, and fix the
labels of their tokens. The CRF labels the rest. Its skip edges link all mentions of a token within a
document, ignoring case and accents, so a name that follows a cue phrase once or appears in an email
address is also detected where there is no local evidence for it.

A token is a candidate for labelling if it contains an uppercase letter or a digit, follows a colon
or an equals sign, is part of a value introduced by a cue, or repeats such a token in the same
document, ignoring case. Other plain words, and function words such as "the", are treated as non-PII
and enter the graph only as features of their neighbours.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from muster.llm.arrays import (
    HashIndex,
    mix_hash,
    owners,
    concat_ranges,
    find_run_offsets,
    to_lists,
)
from muster.llm.pii_examples import generate_synthetic_examples
from muster.llm.pii_patterns import (
    CARD_LENGTHS,
    CUES,
    STRONG_CUES,
    FULL_NAME_CUES,
    FUNCTION_WORDS,
    KINDS,
    PREFILTER_PATTERN,
    passes_luhn,
    find_pattern_spans,
)
from muster.llm.skip_chain import Graph, SkipChainField
from muster.llm.text import (
    fold_case_and_accents,
    hash_spans,
    map_characters,
    split_terms,
    sanitize_text,
    with_text_columns,
)

SPANS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)

# A label is an index into KINDS, or this value for non-PII tokens.
_OUTSIDE_LABEL = len(KINDS)
_EMAIL = KINDS.index("email")
_NAME = KINDS.index("name")

_UPPER, _LOWER, _DIGIT, _SPACE, _JOINER, _ASSIGNS, _AT_SIGN, _OTHER = (
    2**bit for bit in range(8)
)
_CASELESS = 2**8
_LENGTH_BUCKETS = (2, 3, 4, 5, 7, 10, 14, 20, 28)
_MIN_SKIP_TOKEN_LENGTH = 3
_MAX_DIGIT_GROUP_LENGTH = 6

# Flags added to a cue's code to mark a strong cue and a full-name cue, respectively.
_FIRM, _FULL_NAME = 8, 16


def fit_tagger(annotated_docs: DataFrame, max_examples: int = 2_000) -> SkipChainField:
    """Train a CRF tagger on up to ``max_examples`` rows of ``text`` and annotated ``spans``."""
    examples = annotated_docs.select(sanitize_text("text").alias("text"), "spans")
    return _fit_crf(
        examples.orderBy(xxhash64("text", "spans"))
        .limit(max_examples)
        .toArrow()
        .to_pylist()
    )


@cache
def get_default_tagger() -> SkipChainField:
    """Return a CRF tagger trained on synthetic examples, for corpora without annotations."""
    return _fit_crf(generate_synthetic_examples())


def detect_pii(docs: DataFrame, tagger: SkipChainField | None = None) -> DataFrame:
    """Add or replace a ``spans`` column with the PII detected in each row's full ``text``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``by_pattern`` flag that marks pattern matches. Spans are sorted by start, then in ``KINDS``
    order. Matches of different patterns may overlap; CRF predictions never overlap another span.

    A null text is treated as empty and has no spans. Rows are processed independently, so duplicates
    are preserved and empty input returns no rows. Other columns are kept.
    """
    crf = tagger or get_default_tagger()
    return with_text_columns(
        docs, "text", f"spans {SPANS_TYPE}", lambda texts: [_find(texts, crf)]
    )


def redact_pii(docs: DataFrame, tagger: SkipChainField | None = None) -> DataFrame:
    """Replace each ``detect_pii`` span in ``text`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null texts, texts without PII
    and all other columns are unchanged.
    """
    crf = tagger or get_default_tagger()

    def redact(texts: pa.Array) -> list[pa.Array]:
        texts_with_spans = zip(texts, _find(texts, crf).to_pylist())
        redacted_texts = [
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return [pa.array(redacted_texts, pa.string())]

    nested_docs = docs.select(struct("*").alias("row"), "text")
    redacted_docs = with_text_columns(nested_docs, "text", "changed string", redact)
    updated_row = col("row").withField("text", coalesce("changed", "text"))
    return redacted_docs.select(updated_row.alias("row")).select("row.*")


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += [text[position : span["start"]], f"[{span['kind'].upper()}]"]
        position = max(position, span["end"])
    return "".join(parts) + text[position:]


def _fit_crf(examples: list[dict]) -> SkipChainField:
    if not examples:
        raise ValueError("a tagger needs at least one annotated text")
    chunk = _FeaturizedChunk(
        pa.array([example["text"] for example in examples], pa.string())
    )
    spans = [
        (row, span["kind"], span["start"], span["end"])
        for row, example in enumerate(examples)
        for span in example["spans"] or ()
    ]
    labels = chunk.token_labels(chunk.placed(spans), _OUTSIDE_LABEL)
    graph = chunk.graph
    targets = np.where(graph.fixed < 0, labels[chunk.nodes], graph.fixed)
    return SkipChainField.fit(graph, targets, _OUTSIDE_LABEL + 1)


def _find(texts: pa.Array, crf: SkipChainField) -> pa.Array:
    chunk = _FeaturizedChunk(texts)
    marginals = crf.marginals(chunk.graph)
    crf_spans = chunk.spans_of(
        np.where(marginals.max(axis=0) > 0.5, marginals.argmax(axis=0), _OUTSIDE_LABEL)
    )
    labels, starts, ends = np.hstack([chunk.matches, crf_spans])
    order = np.lexsort((labels, starts))
    offsets = np.searchsorted(starts[order], chunk.tokens.text_offsets)
    text_starts = chunk.tokens.text_offsets[owners(offsets)]
    fields = {
        "kind": pa.array(KINDS).take(labels[order]),
        "start": starts[order] - text_starts,
        "end": ends[order] - text_starts,
        "by_pattern": order < chunk.matches.shape[1],
    }
    return to_lists(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), offsets
    )


class _FeaturizedChunk:
    """The CRF graph for a chunk of texts. Spans are (label, start, end) columns with chunk offsets."""

    def __init__(self, texts: pa.Array):
        self.tokens = tokens = split_terms(texts)
        self._texts = owners(tokens.offsets)
        self._folded = fold_case_and_accents(tokens.units)
        self._words = hash_spans(self._folded, tokens.starts, tokens.ends)

        # Bitmasks of the character classes in each token and in the gap after it.
        self._classes = map_characters(tokens.units, _classify_character, np.uint16)
        boundaries = np.column_stack([tokens.starts, tokens.ends]).ravel()
        self._inside, self._after = (
            np.bitwise_or.reduceat(self._classes, boundaries).reshape(-1, 2).T
        )

        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist()
        matches = [
            (row, *span)
            for row in candidate_rows
            for span in find_pattern_spans(texts[row].as_py())
        ]
        self.matches = self.placed(matches)
        self._fixed = self.token_labels(self.matches, -1)

        self._in_text = (
            self._words + mix_hash(np.arange(len(tokens.counts)))[self._texts]
        )
        self._function_words = (
            HashIndex(_hash_phrases(FUNCTION_WORDS)).find(self._words) >= 0
        )
        cues = self._cues()
        run_cues = self._cued_runs(cues)
        candidate_flags = (self._inside & (_UPPER | _DIGIT)) | (
            np.roll(self._after, 1) & _ASSIGNS
        )
        self.nodes = np.flatnonzero(
            (candidate_flags > 0) | (self._fixed >= 0) | self._cued_mentions(run_cues)
        )
        self._announced = cues[self.nodes] % _FULL_NAME
        self._continued = np.where(self._announced > 0, 0, run_cues[self.nodes] % _FIRM)
        self._chains = self._chain_edges()
        self.graph = self._graph()

    def placed(self, spans: list[tuple[int, str, int, int]]) -> np.ndarray:
        """Convert (row, kind, start, end) tuples to a span matrix with chunk-relative offsets."""
        encoded_spans = [
            (row, KINDS.index(kind), start, end) for row, kind, start, end in spans
        ]
        rows, labels, starts, ends = np.array(encoded_spans, np.int64).reshape(-1, 4).T
        text_starts = self.tokens.text_offsets[rows]
        return np.stack([labels, starts + text_starts, ends + text_starts])

    def token_labels(self, spans: np.ndarray, default: int) -> np.ndarray:
        """Return, for each token, the label of an overlapping span, or ``default`` if there is none."""
        first_tokens = np.searchsorted(self.tokens.ends, spans[1], "right")
        counts = np.searchsorted(self.tokens.starts, spans[2]) - first_tokens
        labels = np.full(len(self.tokens.starts), default, np.int8)
        labels[concat_ranges(first_tokens, counts)] = np.repeat(spans[0], counts)
        return labels

    def spans_of(self, labels: np.ndarray) -> np.ndarray:
        """Convert the labels of non-fixed nodes to spans, merging chained nodes with the same label."""
        labels = np.where(self.graph.fixed < 0, labels, _OUTSIDE_LABEL)
        left, right = np.hstack(self._chains)
        continues_span = np.zeros(len(labels) + 1, bool)
        continues_span[right] = labels[left] == labels[right]
        is_pii = labels != _OUTSIDE_LABEL
        is_first = is_pii & ~continues_span[:-1]
        is_last = is_pii & ~continues_span[1:]
        starts = self.tokens.starts[self.nodes[is_first]]
        ends = self.tokens.ends[self.nodes[is_last]]
        return np.stack([labels[is_first], starts, ends])

    def _graph(self) -> Graph:
        nodes = self.nodes
        skip_edges, mention_counts = self._skip_edges(self._in_text[nodes])
        shapes = self._shapes(self._also_plain(self._in_text))
        cues = self._announced
        cue_templates = [cues % _FIRM, cues + 2 * _FIRM * shapes]
        continuation_templates = [self._continued, self._continued + _FIRM * shapes]
        templates = [
            *cue_templates,
            *continuation_templates,
            *self._surroundings(shapes),
        ]
        features = [mix_hash(template, seed) for seed, template in enumerate(templates)]

        # Cue features get full weight at every mention. Other features are averaged over a token's
        # mentions; otherwise a name's many uninformative mentions would outweigh the one with a cue.
        values = np.tile((1 / mention_counts).astype(np.float32), (len(features), 1))
        values[:2], values[2:4] = cues > 0, self._continued > 0

        # Treat email tokens as names, so other mentions of those words get evidence for a name.
        fixed_labels = np.where(self._fixed[nodes] == _EMAIL, _NAME, self._fixed[nodes])
        has_fixed_endpoint = (fixed_labels[skip_edges] >= 0).any(axis=0)
        edges = [
            *self._chains,
            skip_edges[:, ~has_fixed_endpoint],
            skip_edges[:, has_fixed_endpoint],
        ]
        return Graph(np.stack(features), values, fixed_labels, edges)

    def _chain_edges(self) -> list[np.ndarray]:
        """Return edges between adjacent non-fixed nodes: spaced words, digit groups and joined tokens."""
        left = self.nodes[:-1]
        right = self.nodes[1:]
        tokens = self.tokens
        pairs = np.stack([left, right])
        is_adjacent = tokens.starts[right] - tokens.ends[left] == 1
        is_adjacent &= (self._fixed[pairs] < 0).all(axis=0) & (self._announced[1:] == 0)
        char_classes = self._inside[pairs]
        is_spaced = self._after[left] == _SPACE
        is_short = tokens.ends[pairs] - tokens.starts[pairs] <= _MAX_DIGIT_GROUP_LENGTH
        edge_masks = [
            is_spaced & (char_classes & _DIGIT == 0).all(axis=0),
            is_spaced & (is_short & (char_classes == _DIGIT)).all(axis=0),
            self._after[left] == _JOINER,
        ]
        return [np.flatnonzero(is_adjacent & mask) + [[0], [1]] for mask in edge_masks]

    def _skip_edges(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the edges linking the mentions of each token, and each node's mention count.

        Mention n is linked to mention ``n & (n - 1)``, i.e. n with its lowest set bit cleared. This
        needs one edge per mention and keeps the path between any two mentions logarithmic in length.
        """
        nodes = self.nodes
        linked = np.flatnonzero(self._linkable(nodes) & ~self._in_mail_domain())
        linked = linked[np.argsort(keys[linked], kind="stable")]
        counts = np.diff(find_run_offsets(keys[linked]))
        ranks = concat_ranges(0, counts)
        children = np.flatnonzero(ranks)
        mention_counts = np.ones(len(nodes))
        mention_counts[linked] = np.repeat(counts, counts)
        return (
            np.stack([linked[children - (ranks & -ranks)[children]], linked[children]]),
            mention_counts,
        )

    def _linkable(self, indices: np.ndarray) -> np.ndarray:
        """Return whether each token is long enough that its repeats likely have the same meaning."""
        lengths = self.tokens.ends[indices] - self.tokens.starts[indices]
        char_classes = self._inside[indices]
        return (
            lengths - (char_classes == _DIGIT) + (char_classes == _CASELESS)
            >= _MIN_SKIP_TOKEN_LENGTH
        )

    def _in_mail_domain(self) -> np.ndarray:
        """Return whether each node is in the domain of an email address, which does not name a person."""
        labels, starts, ends = self.matches
        starts = starts[labels == _EMAIL]
        ends = ends[labels == _EMAIL]
        at_signs = np.flatnonzero(self._classes == _AT_SIGN)
        domain_spans = np.stack(
            [np.ones_like(ends), at_signs[np.searchsorted(at_signs, starts)], ends]
        )
        return self.token_labels(domain_spans, 0)[self.nodes] > 0

    def _also_plain(self, token_keys: np.ndarray) -> np.ndarray:
        """Return whether each node's token also occurs in its text as a plain word (rare for names)."""
        unique_keys, inverse = np.unique(token_keys[self.nodes], return_inverse=True)
        seen = np.zeros(len(unique_keys) + 1, bool)
        seen[HashIndex(unique_keys).find(np.delete(token_keys, self.nodes))] = True
        return seen[inverse] | self._function_words[self.nodes]

    def _shapes(self, occurs_as_plain: np.ndarray) -> np.ndarray:
        """Encode each node's word shape: character classes plus card-number and plain-word flags."""
        starts = self.tokens.starts[self.nodes]
        ends = self.tokens.ends[self.nodes]
        char_classes = self._inside[self.nodes]
        is_card = np.zeros(len(self.nodes), bool)
        lengths = ends - starts
        for node in np.flatnonzero(
            (char_classes == _DIGIT) & np.isin(lengths, CARD_LENGTHS)
        ):
            digits = self.tokens.units[starts[node] : ends[node]]
            is_card[node] = passes_luhn("".join(map(chr, digits)))
        return char_classes + 512 * is_card + 1024 * occurs_as_plain

    def _cues(self) -> np.ndarray:
        """Return the code (label + 1, plus flags) of the 1-3 token cue before each token, or 0."""
        cue_codes = {
            cue: KINDS.index(kind) + 1 + _FIRM * (cue in STRONG_CUES.get(kind, ()))
            for kind, cues in CUES.items()
            for cue in cues
        }
        cue_codes |= {cue: cue_codes[cue] + _FULL_NAME for cue in FULL_NAME_CUES}
        cue_tokens = split_terms(pa.array(list(cue_codes)))
        word_hashes = hash_spans(
            fold_case_and_accents(cue_tokens.units), cue_tokens.starts, cue_tokens.ends
        )
        last_word_index = HashIndex(np.unique(word_hashes[cue_tokens.offsets[1:] - 1]))
        candidates = np.flatnonzero(last_word_index.find(self._words[:-1]) >= 0) + 1

        cue_index = HashIndex(_hash_phrases(list(cue_codes)))
        starts = self.tokens.starts
        first_in_text = self.tokens.offsets[self._texts[candidates]]
        window_starts = (
            starts[np.maximum(candidates - lag, first_in_text)] for lag in (1, 2, 3)
        )
        matches = [
            cue_index.find(hash_spans(self._folded, start, starts[candidates]))
            for start in window_starts
        ]
        cues = np.zeros(len(starts), int)
        cues[candidates] = np.array([*cue_codes.values(), 0])[np.stack(matches)].max(
            axis=0
        )
        return cues

    def _cued_runs(self, cues: np.ndarray) -> np.ndarray:
        """Return the cue code for each token in a value introduced by a cue, or 0 for other tokens.

        A value extends over adjacent capitalised tokens, from plain words across hyphens and
        underscores, and from a plain first name to the surname after it.
        """
        tokens = self.tokens
        has_upper_or_digit = self._inside & (_UPPER | _DIGIT) > 0
        joins_next = (
            np.isin(tokens.units[tokens.ends[:-1]], [ord("-"), ord("_")])
            & ~has_upper_or_digit[:-1]
        )
        is_first_name = (
            (cues > _FULL_NAME) & ~has_upper_or_digit & ~self._function_words
        )
        next_has_same_shape = (
            self._inside[1:] == self._inside[:-1]
        ) & ~self._function_words[1:]
        joins_next |= (is_first_name & (self._after == _SPACE))[
            :-1
        ] & next_has_same_shape
        next_is_capitalised = has_upper_or_digit[1:] & (
            self._after[:-1] & (_SPACE | _JOINER) > 0
        )
        is_run_start = cues > 0
        is_run_start[1:] |= (tokens.starts[1:] - tokens.ends[:-1] > 1) | ~(
            joins_next | next_is_capitalised
        )
        is_run_start[1:] |= np.diff(self._texts) > 0
        return (
            cues[np.maximum.accumulate(np.arange(len(cues)) * is_run_start)]
            * ~self._function_words
        )

    def _cued_mentions(self, run_cues: np.ndarray) -> np.ndarray:
        """Return whether each token is in a cued run or repeats such a token in the same text."""
        is_mention = run_cues > 0
        cued_token_index = HashIndex(np.unique(self._in_text[is_mention]))
        repeats = np.flatnonzero(cued_token_index.find(self._in_text) >= 0)
        is_mention[repeats[self._linkable(repeats)]] = True
        return is_mention

    def _surroundings(self, shapes: np.ndarray) -> list[np.ndarray]:
        nodes, tokens = self.nodes, self.tokens
        starts = tokens.starts[nodes]
        ends = tokens.ends[nodes]
        text_indices = self._texts[nodes]
        has_previous = nodes > tokens.offsets[text_indices]
        has_next = nodes + 1 < tokens.offsets[text_indices + 1]
        length_buckets = np.searchsorted(_LENGTH_BUCKETS, ends - starts, "right")
        return [
            np.zeros(len(nodes), int),
            shapes,
            shapes * 16 + length_buckets,
            hash_spans(tokens.units, starts, np.minimum(starts + 4, ends))
            + mix_hash(length_buckets),
            self._words[nodes],
            np.where(has_previous, self._words[nodes - 1], 0),
            np.where(has_next, self._words[nodes + has_next], 0),
        ]


def _hash_phrases(phrases: list[str]) -> np.ndarray:
    tokens = split_terms(pa.array(phrases))
    return hash_spans(
        fold_case_and_accents(tokens.units),
        tokens.text_offsets[:-1],
        tokens.text_offsets[1:] - 1,
    )


def _classify_character(character: str) -> int:
    if character.isalpha() and not (character.isupper() or character.islower()):
        return _CASELESS
    if character.isalnum():
        return (
            _DIGIT
            if character.isdecimal()
            else _UPPER if character.isupper() else _LOWER
        )
    symbol_classes = {" ": _SPACE, "-.'_": _JOINER, ":=": _ASSIGNS, "@": _AT_SIGN}
    return next(
        (
            char_class
            for symbols, char_class in symbol_classes.items()
            if character in symbols
        ),
        _OTHER,
    )
