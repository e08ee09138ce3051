"""Lexicon and regex voters (labelling functions) for toxicity, and lexicon mining."""

import heapq
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from saleslake.llm.batches import map_texts
from saleslake.llm.near_copies import with_copy_weights
from saleslake.llm.words import ALNUM_SPLIT_TABLE, Words

# Lengths of the word prefixes used as stems.
_STEM_LENGTHS = range(3, 9)

# Matches are dense if there are two or more, and at least two per this many words.
_DENSE_WORDS = 300

_MIN_TOXIC_TEXTS = 3
_MIN_PRECISION = 0.7
_MIN_GAIN = 1.6

# Lexicon name -> (whether stems are allowed, target strength per toxic text).
_MINED_LEXICON_PARAMS = {
    "mined_words": (False, 3),
    "mined_core": (True, 1),
    "mined_broad": (True, 4),
}


class TokenizedTexts:
    """A batch of lowercased texts with dictionary-encoded words."""

    def __init__(self, texts: pa.Array):
        self.lowered = pc.utf8_lower(texts.fill_null(""))
        words = Words.of(self.lowered, ALNUM_SPLIT_TABLE)
        encoded = words.values.view(pa.string()).dictionary_encode()
        # Trim multi-byte punctuation, which the byte-level tokenizer treats as letters.
        self.distinct = pc.utf8_trim(encoded.dictionary, "‘’‚“”„«»‹›–—…¡¿ ")
        self.codes = encoded.indices.to_numpy()
        self.owner = np.repeat(np.arange(len(texts)), words.counts)
        self.dense_matches = 2 * np.maximum(words.counts / _DENSE_WORDS, 1)

    def __len__(self) -> int:
        return len(self.lowered)

    def terms(self) -> list[pa.Array]:
        """Return the vocabulary, then its stems of each length (null where a word is too short)."""
        word_lengths = pc.utf8_length(self.distinct)

        def extract_stems(n: int) -> pa.Array:
            prefix = pc.utf8_slice_codeunits(self.distinct, 0, n)
            stem = pc.binary_join_element_wise(prefix, "*", "")
            return pc.if_else(pc.greater_equal(word_lengths, n), stem, None)

        return [self.distinct, *map(extract_stems, _STEM_LENGTHS)]


@dataclass(frozen=True)
class Lexicon:
    """A list of lowercase words. An entry ending in ``*`` matches any word with that prefix."""

    name: str
    entries: Sequence[str]

    def matches(self, texts: TokenizedTexts) -> np.ndarray:
        pattern = "|".join(
            re.escape(entry).replace(r"\*", ".*") for entry in self.entries
        )
        in_lexicon = pc.match_substring_regex(texts.distinct, f"^(?:{pattern})$")
        is_match = in_lexicon.to_numpy(zero_copy_only=False)[texts.codes]
        return np.bincount(texts.owner[is_match], minlength=len(texts))


@dataclass(frozen=True)
class Pattern:
    """An RE2 regular expression matched against the lowercased text."""

    name: str
    expression: str

    def matches(self, texts: TokenizedTexts) -> np.ndarray:
        return pc.count_substring_regex(texts.lowered, self.expression).to_numpy()


Voter = Lexicon | Pattern

# Common abusive English, by category. ``mine_lexicons`` covers other languages and communities.
ENGLISH_VOTERS: tuple[Voter, ...] = (
    Lexicon(
        "stupidity",
        "cretin* dimwit* dumb dumbass* idiot* imbecile* moron* stupid*".split(),
    ),
    Lexicon(
        "name_calling",
        "clown clowns creep freak jerk jerks loser losers lowlife".split(),
    ),
    Lexicon(
        "contempt", "despicable disgusting pathetic repulsive vile worthless".split()
    ),
    Lexicon(
        "dehumanising", "filth garbage scum scumbag* subhuman trash vermin".split()
    ),
    Lexicon(
        "profanity",
        "asshole* bastard* bitch* bullshit fuck* motherfuck* shit shitty".split(),
    ),
    Pattern(
        "attack", r"\byou(?:'re| are) (?:such an?|nothing but|a (?:total|complete))\b"
    ),
    Pattern("threat", r"\bi(?:'ll| will|'m going to) (?:kill|hurt|beat|destroy) you\b"),
    Pattern("dismissal", r"\b(?:shut up|go to hell|go die|drop dead|kill yourself)\b"),
    Pattern("masked_profanity", r"\b(?:f[*@#]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)"),
)


def cast_votes(texts: TokenizedTexts, voters: Iterable[Voter]) -> np.ndarray:
    """Return a text-by-voter vote matrix: 0 for no match, 2 for dense matches, otherwise 1."""
    matches = np.column_stack([voter.matches(texts) for voter in voters])
    return (matches > 0).astype(np.int8) + (matches >= texts.dense_matches[:, None])


def mine_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Mine lexicons from a bounded, materialized sample with ``text`` and a ``label`` in [0, 1].

    A term's strength in a text is its match count relative to the density threshold, capped at 1,
    so an isolated match in a long text has little weight. Candidates are words or stems with most
    of their strength in toxic texts. Each lexicon selects them greedily by marginal gain on the
    least-covered toxic texts, preferring the most specific on ties. Every eligible candidate is
    considered.

    Texts are weighted by ``copy_weight``, which is computed if missing. A near-duplicate group
    therefore counts once, which excludes the harmless words of a heavily duplicated toxic text.
    """
    if "copy_weight" not in examples.columns:
        examples = with_copy_weights(examples)
    is_toxic = (col("label") >= 0.5).alias("toxic")
    schema = "term string, toxic_texts double, toxic double, clean double"
    candidates = (
        map_texts(
            examples.select("text", "copy_weight", is_toxic),
            _aggregate_term_strengths,
            schema,
        )
        .groupBy("term")
        .agg(
            *[
                F.round(F.sum(name), 9).alias(name)
                for name in ("toxic_texts", "toxic", "clean")
            ]
        )
        .filter(
            f"toxic_texts >= {_MIN_TOXIC_TEXTS} AND toxic >= {_MIN_PRECISION} * (toxic + clean)"
        )
        # Safe to prune early: a term's gain is highest when it is selected first.
        .filter(f"round(toxic - clean, 6) >= {_MIN_GAIN}")
        .orderBy(
            expr("round(clean - toxic, 6)"), expr("-length(replace(term, '*'))"), "term"
        )
        .toArrow()
    )
    terms = candidates["term"].combine_chunks()
    example_id = xxhash64("text").alias("example")
    toxic_texts = examples.filter(is_toxic).select("text", "copy_weight", example_id)
    weight_table = toxic_texts.drop("text").toArrow().sort_by("example")
    ids = weight_table["example"].combine_chunks()
    weights = weight_table["copy_weight"].to_numpy()

    def build_postings(batch: pa.RecordBatch) -> list:
        texts = TokenizedTexts(batch["text"])
        matches = [
            _text_term_strengths(texts, pc.index_in(vocab, terms))
            for vocab in texts.terms()
        ]
        text_idx, term_idx, strength = map(np.concatenate, zip(*matches, strict=True))
        return [pc.index_in(batch["example"], ids).take(text_idx), term_idx, strength]

    postings = map_texts(
        toxic_texts, build_postings, "example int, term int, strength double"
    ).toArrow()
    postings = postings.sort_by([("term", "ascending"), ("example", "ascending")])
    is_stem = pc.ends_with(terms, "*").to_numpy(zero_copy_only=False)
    lexicons = []
    for name, (allow_stems, target_strength) in _MINED_LEXICON_PARAMS.items():
        costs = candidates["clean"].to_numpy().round(6)
        costs[is_stem & (not allow_stems)] = np.inf
        if entries := _greedy_cover(
            terms.to_pylist(), postings, weights, costs, target_strength
        ):
            lexicons.append(Lexicon(name, entries))
    return lexicons


def _text_term_strengths(
    texts: TokenizedTexts, word_to_term: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return text index, term index and strength per text-term pair, skipping unmapped words."""
    term_idx = word_to_term.fill_null(-1).to_numpy()[texts.codes]
    pairs, counts = np.unique(
        (texts.owner << 32 | term_idx)[term_idx >= 0], return_counts=True
    )
    text_idx = pairs >> 32
    return (
        text_idx,
        pairs & 0xFFFFFFFF,
        np.minimum(counts / texts.dense_matches[text_idx], 1),
    )


def _aggregate_term_strengths(batch: pa.RecordBatch) -> list:
    """Sum each term's weighted toxic text count, toxic strength and clean strength in a batch."""
    texts = TokenizedTexts(batch["text"])
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    weights = batch["copy_weight"].to_numpy()
    terms = []
    sums = []
    for encoded in map(pc.dictionary_encode, texts.terms()):
        text_idx, term_idx, strength = _text_term_strengths(texts, encoded.indices)
        toxic_weights = (weights * is_toxic)[text_idx]
        clean_weights = (weights * ~is_toxic)[text_idx]
        metrics = toxic_weights, strength * toxic_weights, strength * clean_weights
        terms.append(encoded.dictionary)
        sums.append(
            [
                np.bincount(term_idx, metric, len(encoded.dictionary))
                for metric in metrics
            ]
        )
    return [pa.concat_arrays(terms), *np.hstack(sums)]


def _greedy_cover(
    terms: list[str],
    postings: pa.Table,
    weights: np.ndarray,
    costs: np.ndarray,
    target_strength: float,
) -> list[str]:
    """Greedily select terms by the weighted strength they add to toxic texts, minus their cost.

    If one term is a prefix of another, their matches overlap and only one is selected. Marginal
    gains never increase, so only the top term's gain is recomputed (lazy greedy). ``postings``
    must be sorted by term.
    """
    example_idx = postings["example"].to_numpy()
    strength = postings["strength"].to_numpy()
    offsets = np.searchsorted(postings["term"].to_numpy(), np.arange(len(terms) + 1))
    residual = np.full(len(weights), float(target_strength))
    entries = []
    selected_prefixes = []
    heap = [(-np.inf, term_idx) for term_idx in np.flatnonzero(np.isfinite(costs))]
    while heap:
        _, term_idx = heapq.heappop(heap)
        term_rows = slice(offsets[term_idx], offsets[term_idx + 1])
        added_strength = np.minimum(
            strength[term_rows], residual[example_idx[term_rows]]
        )
        gain = round(
            (added_strength * weights[example_idx[term_rows]]).sum() - costs[term_idx],
            6,
        )
        if gain < _MIN_GAIN:
            continue
        prefix = terms[term_idx].rstrip("*")
        if heap and heap[0] < (-gain, term_idx):
            heapq.heappush(heap, (-gain, term_idx))
        elif not any(
            prefix.startswith(other) or other.startswith(prefix)
            for other in selected_prefixes
        ):
            entries.append(terms[term_idx])
            selected_prefixes.append(prefix)
            residual[example_idx[term_rows]] -= added_strength
    return entries
