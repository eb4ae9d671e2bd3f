"""Detect the licence that each file declares, or inherits from the nearest ancestor folder with a licence file.

A notice may appear anywhere in a text. Each sentence containing a licence keyword is compared with the templates
by cosine similarity of sparse TF-IDF vectors of unigrams and bigrams. Sentences are matched both line by line and
across line breaks, since headers are often wrapped.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import hypot, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.llm.batches import map_texts
from gaugehouse.llm.corpus import sanitise_text
from gaugehouse.llm.licence_templates import standard_templates
from gaugehouse.operators.lookup import lookup_join
from gaugehouse.session import checkpoint_dataframe

UNRECOGNISED = "NOASSERTION"
MIN_SIMILARITY = 0.6
LICENCE_KEYWORDS = (
    "licens",
    "licenc",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
    "cc by",
    "cc-by",
    "cc0",
)
_LICENCE_FILE = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]+|\.(txt|md|rst|lesser|lib))?$"
)
_WORD = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_SENTENCE_END = re.compile(r"\.(?<!\bv\.)\s|\n[ \t\r#*/;%-]*\n")


class TemplateIndex:
    """An inverted index of licence templates. Terms used by fewer licences get higher weights."""

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        if invalid_templates := [
            text for _, text in templates if not _has_licence_keyword(text.lower())
        ]:
            raise ValueError(
                f"A template needs one of the cues {LICENCE_KEYWORDS}, but this has none: {invalid_templates[0]}"
            )
        term_licence_pairs = {
            (term, licence)
            for licence, text in templates
            for term in _extract_terms(text)
        }
        self._users = Counter(term for term, _ in term_licence_pairs)
        self._licence_count = len({licence for licence, _ in templates})
        self._templates: list[tuple[str, float]] = []
        self._postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for template_id, (licence, text) in enumerate(sorted(templates)):
            weights = self.vector(text)
            self._templates.append((licence, hypot(*weights.values())))
            for term, weight in weights.items():
                self._postings[term].append((template_id, weight))

    def vector(self, text: str) -> dict[str, float]:
        """Return the TF-IDF weight of each term. Out-of-vocabulary terms are weighted as if one licence used them."""
        return {
            term: (1 + log(count))
            * log(1 + self._licence_count / max(self._users[term], 1))
            for term, count in Counter(_extract_terms(text)).items()
        }

    def best_match(self, text: str, min_similarity: float) -> tuple[str, float] | None:
        """Return the declared licence and its best cosine similarity, or None if no match reaches `min_similarity`.

        Each sentence counts towards its most similar templates, and the licence with the most matched text is
        selected, so a grant of rights outranks a preceding "All rights reserved". Ties resolve to the first licence
        in sort order.
        """
        best_cosines: dict[int, float] = defaultdict(float)
        for passage in _extract_candidate_passages(text.lower()):
            cosines = self._cosines(passage)
            threshold = max([min_similarity, *cosines.values()])
            best_cosines |= {
                template_id: max(cosine, best_cosines[template_id])
                for template_id, cosine in cosines.items()
                if cosine >= threshold
            }
        scores = defaultdict(float)
        similarities = defaultdict(float)
        for template_id, cosine in sorted(best_cosines.items()):
            licence, norm = self._templates[template_id]
            scores[licence] += cosine**2 * norm
            similarities[licence] = max(similarities[licence], cosine)
        return max(
            similarities.items(), key=lambda match: scores[match[0]], default=None
        )

    def _cosines(self, passage: str) -> dict[int, float]:
        """Return the cosine similarity to each template that shares a term with the passage."""
        weights = self.vector(passage)
        dot_products = defaultdict(float)
        for term, weight in weights.items():
            for template_id, template_weight in self._postings.get(term, ()):
                dot_products[template_id] += weight * template_weight
        norm = hypot(*weights.values())
        return {
            template_id: round(
                dot_products[template_id] / norm / self._templates[template_id][1], 12
            )
            for template_id in dot_products
        }


def detect_licence(
    text: str = "text",
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> Column:
    """Return a struct of the `licence` declared anywhere in the text and its `similarity`, both null if unmatched."""
    index = TemplateIndex(templates or standard_templates())

    def match_batch(texts: pa.Array) -> pa.Array:
        matches = [
            index.best_match(value.as_py(), min_similarity) or (None, None)
            for value in texts
        ]
        return pa.array(
            matches, pa.struct({"licence": pa.string(), "similarity": pa.float64()})
        )

    return map_texts(
        sanitise_text(text), match_batch, "licence string, similarity double"
    )


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return `doc_id`, `path`, `licence`, `similarity` and `inherited_from` for each (`doc_id`, `path`, `text`) row.

    A file's own notice takes precedence. Otherwise it inherits from the licence file (LICENSE, COPYING, etc.) in
    the nearest ancestor folder, and `inherited_from` is that file's path. With neither, the last three columns are
    null. A licence file that matches no template gets `NOASSERTION`, which is also inherited. If a folder has
    several licence files, the highest similarity is used, with ties broken by licence and path in ascending order.

    A null or empty text declares no licence, and a null path inherits none. Empty and `.` path segments are
    skipped. Duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    segments = F.filter(F.split("path", "/"), lambda segment: ~segment.isin("", "."))
    is_licence_file = F.coalesce(
        F.try_element_at(segments, F.lit(-1)).rlike(_LICENCE_FILE), F.lit(False)
    )
    folder = F.array_join(
        F.slice(segments, 1, F.greatest(F.array_size(segments) - 1, F.lit(0))), "/"
    )
    scanned = checkpoint_dataframe(
        files.select(
            "doc_id",
            "path",
            folder.alias("folder"),
            is_licence_file.alias("is_licence_file"),
            detect_licence("text", templates, min_similarity).alias("stated"),
        )
    )
    declared = F.coalesce(
        "stated.licence", F.when(F.col("is_licence_file"), UNRECOGNISED)
    )
    candidate = F.struct(
        -F.zeroifnull("stated.similarity"),
        declared.alias("licence"),
        "stated.similarity",
        "path",
    )
    folder_licences = checkpoint_dataframe(
        scanned.filter("is_licence_file")
        .groupBy("folder")
        .agg(F.min(candidate).alias("offer"))
    )

    inherited = F.when(declared.isNull(), F.col("offer"))
    return lookup_join(
        scanned,
        _find_inherited_licences(scanned.select("folder").distinct(), folder_licences),
        ["folder"],
    ).select(
        "doc_id",
        "path",
        F.coalesce(declared, inherited["licence"]).alias("licence"),
        F.coalesce("stated.similarity", inherited["similarity"]).alias("similarity"),
        inherited["path"].alias("inherited_from"),
    )


def _find_inherited_licences(
    folders: DataFrame, folder_licences: DataFrame
) -> DataFrame:
    """Return the licence (`offer`) of each folder's nearest licensed ancestor, if any, including the folder itself."""
    depths = F.sequence(F.lit(0), F.array_size(F.split("folder", "/")))
    ancestors = folders.filter(F.col("folder").isNotNull()).withColumn(
        "depth", F.explode(depths)
    )
    ancestors = ancestors.withColumn(
        "ancestor", F.expr("substring_index(folder, '/', depth)")
    )
    candidates = lookup_join(
        ancestors, folder_licences.withColumnRenamed("folder", "ancestor"), ["ancestor"]
    )
    return checkpoint_dataframe(
        candidates.filter(F.col("offer").isNotNull())
        .groupBy("folder")
        .agg(F.max_by("offer", "depth").alias("offer"))
    )


def _has_licence_keyword(text: str) -> bool:
    return any(keyword in text for keyword in LICENCE_KEYWORDS)


def _extract_candidate_passages(text: str) -> Iterator[str]:
    if _has_licence_keyword(text):
        sentences = filter(_has_licence_keyword, _SENTENCE_END.split(text))
        yield from dict.fromkeys(
            passage
            for sentence in sentences
            for passage in (
                sentence,
                *filter(_has_licence_keyword, sentence.splitlines()),
            )
        )


def _extract_terms(text: str) -> list[str]:
    words = _WORD.findall(text.lower().replace("licenc", "licens"))
    return words + [" ".join(bigram) for bigram in pairwise(words)]
