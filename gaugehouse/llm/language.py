"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed greedily, left to right, into the longest phrases that occur in a language's reference text. The
phrase count times the bits needed to encode a phrase estimates the text's cross-entropy in that language, and the
language with the lowest estimate is predicted. Texts are compared as lower-case UTF-8, with each run of non-letter
ASCII characters collapsed to one space. Lines are deduplicated so that boilerplate cannot outweigh the prose.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.llm.batches import map_texts
from gaugehouse.llm.corpus import sanitise_text
from gaugehouse.llm.suffix_automaton import SuffixAutomaton
from gaugehouse.session import create_small_dataframe

UNDETERMINED = "und"
PASSAGES = 400
PASSAGE_CHARS = 150
MAX_LANGUAGES = 256
MAX_MODEL_BYTES = 512 << 20
# Long texts are chunked for vectorised parsing. Each split adds at most one phrase in any language.
CHUNK_BYTES = 1024
_LENGTH_BITS = 8
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in ascending order, each with its suffix automaton and its cost per phrase in bits."""

    languages: tuple[str, ...]
    automata: tuple[SuffixAutomaton, ...]
    phrase_bits: tuple[float, ...]

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Return the code length in bits of each text (row) in each language (column)."""
        chunks = [
            (text_index, text[start : start + CHUNK_BYTES])
            for text_index, text in enumerate(map(normalised, texts))
            for start in range(0, len(text), CHUNK_BYTES)
        ]
        text_indices, chunks = zip(*sorted(chunks, key=lambda chunk: -len(chunk[1])))
        lengths = np.array([len(chunk) for chunk in chunks])
        padded = np.frombuffer(
            b"".join(chunk.ljust(CHUNK_BYTES) for chunk in chunks), np.uint8
        )
        columns = padded.reshape(-1, CHUNK_BYTES).T.copy()
        phrase_counts = [
            np.bincount(text_indices, automaton.count_phrases(columns, lengths))
            for automaton in self.automata
        ]
        return np.column_stack(phrase_counts) * self.phrase_bits

    def identify(self, texts: list[str]) -> list[tuple[str, float]]:
        """Predict the language of each text, with a confidence score from 0 to 1."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1, keepdims=True)
        # Random variation in a code length is on the order of its square root.
        scores = 1 / np.exp((min_bits - bits) / np.sqrt(min_bits)).sum(axis=1)
        return [
            (
                (self.languages[best_index], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, best_index, score in zip(texts, bits.argmin(axis=1), scores)
        ]


def normalised(text: str) -> bytes:
    """Normalise a text to the bytes used for parsing, with a leading and a trailing space."""
    unique_lines = b" ".join(dict.fromkeys(text.lower().encode().splitlines()))
    return b" ".join(
        [b"", *unique_lines.translate(_NON_LETTERS_TO_SPACES).split(), b""]
    )


def train_languages(
    labelled: DataFrame, passages: int = PASSAGES, passage_chars: int = PASSAGE_CHARS
) -> LanguageModel:
    """Train a model on (`doc_id`, `text`, `lang`) rows, skipping those with a null language or no letters.

    Each language's reference text is a bounded sample: `passage_chars` characters from each of at most `passages`
    rows. Rows and offsets are sampled by hash. Languages with fewer rows get proportionally longer passages.
    Raises `ValueError` if there are more than `MAX_LANGUAGES` languages or the automata exceed `MAX_MODEL_BYTES`.
    """
    valid_rows = labelled.select("doc_id", "lang", sanitise_text().alias("text"))
    valid_rows = valid_rows.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    language_counts = valid_rows.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")

    sample_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11)
    passage_length = F.floor(
        passages * passage_chars / F.least("rows", F.lit(passages))
    ).cast("int")
    start = 1 + F.col("lot") % F.greatest(
        F.char_length("text") - passage_length + 1, F.lit(1)
    )
    sampled = (
        valid_rows.join(
            F.broadcast(
                create_small_dataframe(
                    labelled.sparkSession, language_counts, "lang string, rows bigint"
                )
            ),
            "lang",
        )
        .withColumn("lot", sample_hash)
        .filter(F.col("lot") / 2**53 < 2 * passages / F.col("rows"))
        .select(
            "lang",
            "lot",
            F.substring("text", start.cast("int"), passage_length).alias("passage"),
        )
        .distinct()
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("lang").orderBy("lot", "passage")),
        )
        .filter(F.col("rank") <= passages)
    )
    by_language = groupby(sorted(sampled.collect()), key=lambda row: row.lang)
    return build_language_model(
        (language, " ".join(row.passage for row in rows))
        for language, rows in by_language
    )


def build_language_model(reference_texts: Iterable[tuple[str, str]]) -> LanguageModel:
    """Build a model from (language, reference text) pairs."""
    languages, automata, phrase_bits = [], [], []
    for language, text in sorted(reference_texts):
        reference = normalised(text)
        languages.append(language)
        automata.append(SuffixAutomaton.of(reference))
        phrase_bits.append(log2(len(reference)) + _LENGTH_BITS)
        if sum(automaton.moves.nbytes for automaton in automata) > MAX_MODEL_BYTES:
            raise ValueError(
                "The automata are too large to broadcast. Use less text per language."
            )
    return LanguageModel(tuple(languages), tuple(automata), tuple(phrase_bits))


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Set `lang_pred` and its confidence `score` using only each row's full `text`. Other columns are preserved.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
    Ties resolve to the first language in code point order. Empty input gives an empty result.
    """
    broadcast_automata = documents.sparkSession.sparkContext.broadcast(
        [vars(automaton) for automaton in model.automata]
    )
    languages = model.languages
    phrase_bits = model.phrase_bits

    def identify_batch(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(
            languages,
            tuple(SuffixAutomaton(**fields) for fields in broadcast_automata.value),
            phrase_bits,
        )
        return pa.array(
            local_model.identify(texts.to_pylist()),
            pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
        )

    prediction = map_texts(
        sanitise_text(), identify_batch, "lang_pred string, score double"
    ).alias("found")
    return (
        documents.drop("lang_pred", "score")
        .select(F.struct("*").alias("row"), prediction)
        .select("row.*", "found.*")
    )
