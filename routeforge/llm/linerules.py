"""Line-first cleaning of documents by rules.

Each line is judged on its own: by its punctuation, by whether it looks like
navigation, and by whether it is boilerplate. Failing lines are taken out,
and a document that loses too much of its text that way is rejected. Judging
lines first keeps good prose that merely carries a menu or a notice, and
still rejects documents that are made of such lines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from routeforge.llm.batches import slices

SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Openings of lines that state terms or site notices and say nothing of the topic.
BOILERPLATE = re.compile(
    r"(?:all rights reserved|copyright\b|©|\(c\) ?\d{4}|(?:this work is )?licen[sc]ed under|released under the|"
    r"terms of (?:use|service)|privacy policy|cookie (?:policy|settings)|this (?:site|website) uses cookies|"
    r"(?:please )?enable javascript|lorem ipsum|click here|subscribe to our|sign up for our)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a line's words, or of a document's word characters for ``max_lost``."""

    min_words: int = 50
    max_repeat_pct: int = 50
    max_symbols: float = 0.3
    max_marks: float = 0.6
    max_separators: float = 0.2
    max_upper: float = 0.6
    min_distinct: float = 0.25
    long_line: int = 20
    boilerplate_words: int = 20
    max_lost: float = 0.4


def count_repeat_words(words: list) -> int:
    """Words that lie in a 3-word window found twice or more, the first finding included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, total, covered = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def line_fails(line: str, rules: LineRules) -> str | None:
    """The rule that a line with words breaks: navigation, punctuation, boilerplate, or None.

    Navigation: items set apart by separators, or one item over and over.
    Punctuation: symbols or exclamation marks in place of sentences, or
    shouting. Boilerplate: a short line that opens with a notice.
    """
    words = line.split()
    n = len(words)
    if n == 0:
        return None
    separators = sum(map(words.count, ("|", "»", "›", "•", "·", ">", "/")))
    if separators > rules.max_separators * n:
        return "navigation"
    if n >= rules.long_line and len(set(words)) < rules.min_distinct * n:
        return "navigation"
    if sum(map(line.count, SYMBOLS)) > rules.max_symbols * n or line.count("!") > rules.max_marks * n:
        return "punctuation"
    if n >= 4 and line != line.lower():
        upper = sum(len(w) > 1 and w.isupper() for w in words)
        if upper > rules.max_upper * n:
            return "punctuation"
    if n <= rules.boilerplate_words and BOILERPLATE.match(line.lstrip()):
        return "boilerplate"
    return None


def clean_text(text: str, rules: LineRules) -> tuple[str, float]:
    """The text without failing lines, and the share of its word characters that they held.

    A line repeated from earlier in the text is judged as before.
    """
    verdicts: dict[str, str | None] = {}
    kept, total, lost = [], 0, 0
    for line in text.split("\n"):
        if line not in verdicts:
            verdicts[line] = line_fails(line, rules)
        size = len(line) - sum(map(line.count, SPACE))
        total += size
        if verdicts[line] is None:
            kept.append(line)
        else:
            lost += size
    return "\n".join(kept), lost / total if total else 0.0


def judge(text: str, rules: LineRules) -> dict:
    words = text.encode().split()  # bytes split on ASCII white space only
    n_words, n_repeat = len(words), count_repeat_words(words)
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    base_failed = n_words < rules.min_words or 100 * n_repeat > rules.max_repeat_pct * n_words
    cleaned, lost = clean_text(text, rules)
    return {
        "n_words": n_words,
        "word_chars": len(text) - sum(map(text.count, SPACE)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat,
        "base_failed": base_failed,
        "kept": not base_failed and lost <= rules.max_lost and bool(cleaned.strip(SPACE)),
        "lost_share": lost,
        "cleaned": cleaned,
    }


COLUMNS = {
    "n_words": ("long", pa.int64()),
    "word_chars": ("long", pa.int64()),
    "n_symbols": ("long", pa.int64()),
    "n_dup_lines": ("long", pa.int64()),
    "n_repeat_words": ("long", pa.int64()),
    "base_failed": ("boolean", pa.bool_()),
    "kept": ("boolean", pa.bool_()),
    "lost_share": ("double", pa.float64()),
    "cleaned": ("string", pa.string()),
}


def apply_line_rules(docs: DataFrame, rules: LineRules = LineRules(), keep: tuple[str, ...] = ("doc_id",), with_text: bool = True) -> DataFrame:
    """Judge every row of ``docs`` by its whole text.

    Returns the columns named in ``keep`` as they are, the counts, the verdict
    and, if asked for, the cleaned text. Null and empty texts have no words
    and fail. Repeated rows are judged alike; other columns aren't read, so
    their names may clash.
    """
    made = {k: v for k, v in COLUMNS.items() if with_text or k != "cleaned"}
    rows = docs.select(*keep, docs["text"].alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "__text"):
            found = [judge(text or "", rules) for text in batch.column("__text").to_pylist()]
            columns = [pa.array([x[name] for x in found], kind) for name, (_, kind) in made.items()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], *made])

    schema = T.StructType(rows.schema.fields[:-1])
    for name, (kind, _) in made.items():
        schema.add(name, kind)
    return rows.mapInArrow(run, schema)
