"""Detect license notices by aligning texts with license templates using patience alignment."""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, get, lit, transform

from pressbox.llm.batches import map_text_batches
from pressbox.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    select_keyed_texts,
)
from pressbox.llm.license_templates import (
    LICENSE_CATEGORIES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
)

WORD_PATTERN = re.compile(r"[^\W_]+")
# Maps spelling variants to their canonical form.
CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "noderivs": "noderivatives",
}
NOTICE_SCHEMA = (
    "struct<license string, category string, start long, end long, coverage double>"
)
NOTICE_ARROW_TYPE = pa.struct(
    {
        "license": pa.string(),
        "category": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
    }
)

IndexPairs = list[tuple[int, int]]


class TokenizedTemplate(NamedTuple):
    """A license template split into words. ``seed`` is the index of its first keyword in ``words``."""

    license: str
    category: str
    words: list[str]
    keys: set[str]
    seed: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Find all license notices in each document.

    Matching ignores case, punctuation and line breaks. The text is aligned with a template around each
    occurrence of the template's first keyword (the seed). An alignment is a notice if it includes all keywords
    and covers at least ``min_coverage`` of both the template and the matched text span. When notices overlap,
    the one with the most aligned words is kept, so a longer license name takes precedence over one it contains.

    Returns one row per input row: ``doc_id``; the ``license``, ``category`` and ``coverage`` of the most
    restrictive notice (null if none); all ``notices`` in order, with spans in code points; and ``text_hash``.

    Null and empty texts have no notices, and long texts are not truncated. Ties in restrictiveness go to the
    first notice. Duplicate rows and rows with null IDs are scanned normally. Extra columns are ignored, and
    empty input returns an empty DataFrame.
    """
    by_seed = defaultdict(list)
    for template in templates:
        words = tokenize_words(template.wording)
        keywords = tokenize_words(template.keys)
        if (
            not keywords
            or not set(keywords) <= set(words)
            or template.category not in LICENSE_CATEGORIES
        ):
            raise ValueError(
                f"{template.license} needs a known category and keys from its wording"
            )
        by_seed[keywords[0]].append(
            TokenizedTemplate(
                template.license,
                template.category,
                words,
                set(keywords),
                words.index(keywords[0]),
            )
        )

    scan_fn = partial(_scan_batch, by_seed=dict(by_seed), min_coverage=min_coverage)
    scanned_df = map_text_batches(
        select_keyed_texts(docs),
        scan_fn,
        f"{DOCUMENT_KEY_SCHEMA}, notices array<{NOTICE_SCHEMA}>",
    )
    category_ranks = transform(
        "notices",
        lambda notice: array_position(
            lit(list(LICENSE_CATEGORIES)), notice["category"]
        ),
    )
    most_restrictive = get(
        "notices",
        (array_position(category_ranks, array_max(category_ranks)) - 1).cast("int"),
    )
    license_columns = (
        most_restrictive[name].alias(name)
        for name in ("license", "category", "coverage")
    )
    return scanned_df.select("doc_id", *license_columns, "notices", "text_hash")


def tokenize_words(text: str) -> list[str]:
    """Split text into lowercase alphanumeric tokens and normalize spelling variants."""
    return [
        CANONICAL_SPELLINGS.get(word, word)
        for word in map(str.lower, WORD_PATTERN.findall(text))
    ]


def patience_align(left: Sequence[str], right: Sequence[str]) -> IndexPairs:
    """Align two word sequences and return the index pairs of matching words, increasing on both sides.

    Words that occur exactly once on each side are anchors, and their longest increasing subsequence is kept.
    The gaps between anchors are aligned recursively, since more words become unique in a smaller range. A gap
    with no anchors keeps only its common prefix and suffix.
    """
    pairs, gaps = [], [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        if left_start == left_end or right_start == right_end:
            continue
        left_unique, right_unique = _get_unique_word_positions(
            left, left_start, left_end
        ), _get_unique_word_positions(right, right_start, right_end)
        anchors = find_longest_increasing_subsequence(
            [
                (pos, right_unique[word])
                for word, pos in left_unique.items()
                if word in right_unique
            ]
        )
        if not anchors:
            anchors = [
                (i, j)
                for i, j in ((left_start, right_start), (left_end - 1, right_end - 1))
                if left[i] == right[j]
            ][:1]
        pairs += anchors
        for i, j in [*anchors, (left_end, right_end)] if anchors else []:
            gaps.append((left_start, i, right_start, j))
            left_start, right_start = i + 1, j + 1
    return sorted(pairs)


def find_longest_increasing_subsequence(pairs: IndexPairs) -> IndexPairs:
    """Return the longest subsequence of pairs with an increasing second index, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _get_unique_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def _scan_batch(
    docs: pa.RecordBatch,
    by_seed: dict[str, list[TokenizedTemplate]],
    min_coverage: float,
) -> pa.RecordBatch:
    seed_pattern = "|".join(
        [
            *by_seed,
            *(
                spelling
                for spelling, word in CANONICAL_SPELLINGS.items()
                if word in by_seed
            ),
        ]
    )
    has_seed = pc.match_substring_regex(
        docs["text"], rf"(^|[^0-9A-Za-z])(?i:{seed_pattern})($|[^0-9A-Za-z])"
    )
    notices = [[] for _ in range(len(docs))]
    for row in np.flatnonzero(has_seed):
        notices[row] = _find_notices(docs["text"][row].as_py(), by_seed, min_coverage)
    return docs.select(DOCUMENT_KEY_COLUMNS).append_column(
        "notices", pa.array(notices, pa.list_(NOTICE_ARROW_TYPE))
    )


def _find_notices(
    text: str, by_seed: dict[str, list[TokenizedTemplate]], min_coverage: float
) -> list[tuple]:
    words = tokenize_words(text)
    matches = sorted(
        _match_templates(words, by_seed, min_coverage),
        key=lambda match: (-len(match[1]), len(match[0].words)),
    )
    spans = [word.span() for word in WORD_PATTERN.finditer(text)] if matches else []
    notices = []
    is_covered = np.zeros(len(words), bool)
    for template, positions in matches:
        first, last = positions[0], positions[-1]
        if not is_covered[first : last + 1].any():
            is_covered[first : last + 1] = True
            coverage = len(positions) / len(template.words)
            notices.append(
                (
                    template.license,
                    template.category,
                    spans[first][0],
                    spans[last][1],
                    coverage,
                )
            )
    return sorted(notices, key=lambda notice: notice[2])


def _match_templates(
    words: list[str], by_seed: dict[str, list[TokenizedTemplate]], min_coverage: float
) -> Iterator[tuple[TokenizedTemplate, list[int]]]:
    """Yield each matching template with the positions of its aligned words in the text."""

    def can_match(available_words: set[str], template: TokenizedTemplate) -> bool:
        return (
            template.keys <= available_words
            and sum(word in available_words for word in template.words)
            / len(template.words)
            >= min_coverage
        )

    # Only words present in the text can be aligned, so prefiltering on vocabulary skips nearly all spurious seed hits.
    vocabulary = set(words)
    seeds = vocabulary.intersection(by_seed)
    candidates = {
        seed: [
            template for template in by_seed[seed] if can_match(vocabulary, template)
        ]
        for seed in seeds
    }
    for pos, word in enumerate(words):
        for template in candidates.get(word, ()):
            radius = 2 * len(template.words)
            if not can_match(
                set(words[max(0, pos - radius) : pos + 1 + radius]), template
            ):
                continue
            before = _align_from_seed(
                template.words[: template.seed][::-1],
                words[max(0, pos - radius) : pos][::-1],
            )
            after = _align_from_seed(
                template.words[template.seed + 1 :], words[pos + 1 : pos + 1 + radius]
            )
            positions = [
                *(pos - 1 - offset for offset in reversed(before)),
                pos,
                *(pos + 1 + offset for offset in after),
            ]
            span_length = max(len(template.words), positions[-1] - positions[0] + 1)
            if len(positions) / span_length >= min_coverage and template.keys <= {
                words[i] for i in positions
            }:
                yield template, positions


def _align_from_seed(template: list[str], text: list[str]) -> list[int]:
    """Return the aligned positions in ``text``. Both inputs are ordered outward from the seed.

    The common prefix is aligned without anchors. The alignment is open-ended, so it is truncated at its
    highest score (+2 per aligned word, -1 per skipped text word), which drops spurious matches further out.
    """
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(template, text)) if a != b),
        min(len(template), len(text)),
    )
    remaining_pairs = patience_align(
        template[prefix_length:], text[prefix_length : 2 * len(template) + 1]
    )
    positions = [
        *range(prefix_length),
        *(prefix_length + pos for _, pos in remaining_pairs),
    ]
    scores = [
        0,
        *(2 * count - (pos + 1 - count) for count, pos in enumerate(positions, 1)),
    ]
    return positions[: scores.index(max(scores))]
