"""Chat formatting into windows of a bounded number of tokens.

The turns of a conversation are laid out in a template that marks who speaks.
A conversation longer than the budget becomes several windows. Prefix sums of
the turns' token counts pick the longest run of whole turns that fits; the
system turn opens every window, and a limited part of the history is repeated
before the new turns. Text to learn from (assistant turns) is listed as spans
in its first window only: where it is repeated as history, it is masked.

Control strings inside texts are escaped, so a text can't forge a turn, and
windows read back to exactly the turns that went in.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from routeforge.llm import bpe

START, END = "<|im_start|>", "<|im_end|>"
#: In a text, "<|" is written as "<\|", and a backslash run before "|" grows by one.
ESCAPE, UNESCAPE = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return ESCAPE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"<\1|", text)


def role_name(role: str | None) -> str:
    """A role as it stands in the template: newlines would end the header, so they are escaped too."""
    return escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))


def role_of(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))


class Windows:
    """Lays out the turns of one conversation at a time; holds no more than a budget's worth of them."""

    def __init__(self, conv_id: int | None, budget: int, history: int, count_tokens: Callable[[str], int]):
        self.conv_id, self.budget, self.history, self.count_tokens = conv_id, budget, history, count_tokens
        self.system: tuple | None = None
        self.old: list[tuple] = []
        self.new: list[tuple] = []
        self.spent, self.made, self.seen = 0, 0, 0

    def add(self, role: str | None, text: str | None) -> Iterator[dict]:
        """Take the next turn; yields each window that it completes."""
        shown = f"{START}{role_name(role)}\n{escape(text or '')}{END}\n"
        turn = (self.seen, role or "", shown, self.count_tokens(shown))
        fixed = self.system[3] if self.system else 0
        # an opening system turn waits for a turn to go with it, whatever their size
        alone = len(self.new) == 1 and self.new[0][:2] == (0, "system")
        if self.new and not alone and fixed + self.spent + turn[3] > self.budget:
            yield self.close()
            fixed = self.system[3] if self.system else 0
        if not self.new and self.old:
            # the longest run of latest turns that fits both the history's share and the budget; the turn
            # just before needs only the budget, so that an answer keeps its question
            room = self.budget - fixed - turn[3]
            sums = list(accumulate((t[3] for t in reversed(self.old)), initial=0))
            count = max(bisect_right(sums, max(0, min(self.history, room))) - 1, int(sums[1] <= room))
            self.old = self.old[len(self.old) - count :]
            self.spent = sums[count]
        self.new.append(turn)
        self.spent += turn[3]
        self.seen += 1

    def close(self) -> dict:
        """The window of the turns held; they become history for the next."""
        again = [*([self.system] if self.system else []), *self.old]
        text, loss, at = [], [], 0
        for turn in [*again, *self.new]:
            if turn[1] == "assistant" and turn[0] >= self.new[0][0]:
                header = turn[2].index("\n") + 1
                loss.append({"start": at + header, "stop": at + len(turn[2]) - len(END) - 1})
            text.append(turn[2])
            at += len(turn[2])
        window = {
            "conv_id": self.conv_id,
            "window": self.made,
            "text": "".join(text),
            "n_tokens": sum(t[3] for t in [*again, *self.new]),
            "repeated": len(again),
            "loss": loss,
        }
        if self.system is None and self.new[0][0] == 0 and self.new[0][1] == "system":
            self.system = self.new[0]
        # a system turn is repeated in its own place, not as history
        self.old = [t for t in [*self.old, *self.new] if self.system is None or t[0] != 0]
        self.new, self.spent, self.made = [], 0, self.made + 1
        return window


WINDOWS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("window", pa.int64()),
        ("text", pa.string()),
        ("n_tokens", pa.int64()),
        ("repeated", pa.int32()),
        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
    ]
)


def batched(rows: Iterator[dict], schema: pa.Schema, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Gather rows with a ``text`` into batches of about ``size`` characters."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row.get("text", "")) + 100
        if chars >= size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512, tokenizer: str | None = None) -> DataFrame:
    """Lay out conversations (conv_id, turn, role, text) as training windows.

    A window repeats up to ``history`` tokens of earlier turns, and the turn
    just before its new ones even if that alone is longer, as the budget allows.
    Tokens are those of the ``tokenizer`` file, the template's included. It
    splits at white space, and turns end in a newline, so counts add up.

    Returns one row per window: conv_id, window (0, 1, ...), text, n_tokens,
    repeated (how many of its first turns were in an earlier window) and loss
    (character spans to learn from). The opening system turn is in every
    window, whatever its size, and history gets only the room that is left. A
    turn that doesn't fit the budget beside the system turn shares a window
    with nothing else; that window is longer than the budget, as turns are
    never cut. Turns follow by number, then by role
    and text where numbers repeat, null first; repeated rows are repeated
    turns. A null role or text counts as empty; rows with a null conv_id form
    one conversation. Other columns aren't read.

    Tasks stream over their sorted rows and hold one window at a time, so a
    conversation may be of any length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.encoder(tokenizer or bpe.default_tokenizer())

        def count_tokens(text: str) -> int:
            return len(encoder.encode(text.encode())) // 4

        def windows() -> Iterator[dict]:
            now: Windows | None = None
            for batch in batches:
                for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                    if now is None or now.conv_id != conv_id:
                        if now:
                            yield now.close()
                        now = Windows(conv_id, budget, history, count_tokens)
                    yield from now.add(role, text)
            if now:
                yield now.close()

        return batched(windows(), WINDOWS)

    rows = turns.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = "conv_id long, window long, text string, n_tokens long, repeated int, loss array<struct<start:long,stop:long>>"
    return ordered.select("conv_id", "role", "text").mapInArrow(run, schema)


def parse_window(text: str) -> list[tuple[str, str, int, int]]:
    """Role, text, and the span of the escaped text, for each turn of a window."""
    return [(role_of(m[1]), unescape(m[2]), m.start(2), m.end(2)) for m in TURN.finditer(text)]


SUMMARY = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("n_windows", pa.int64()),
    ]
)


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Read windows back: per conversation, its turns and its text to learn from as counts and digests.

    turns_sha256 is over role, newline, text, newline for each turn once;
    loss_sha256 is over the unescaped text under the loss spans, in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[dict]:
            now = None
            for batch in batches:
                for row in batch.to_pylist():
                    if now is None or now["conv_id"] != row["conv_id"]:
                        if now:
                            yield done(now)
                        now = {"conv_id": row["conv_id"], "turns": hashlib.sha256(), "loss": hashlib.sha256(), "n_turns": 0, "loss_chars": 0, "formatted_chars": 0, "n_windows": 0}
                    for role, text, *_ in parse_window(row["text"])[row["repeated"] :]:
                        now["turns"].update(f"{role}\n{text}\n".encode())
                        now["n_turns"] += 1
                    for span in row["loss"]:
                        learned = unescape(row["text"][span["start"] : span["stop"]])
                        now["loss"].update(learned.encode())
                        now["loss_chars"] += len(learned)
                    now["formatted_chars"] += len(row["text"])
                    now["n_windows"] += 1
            if now:
                yield done(now)

        def done(now: dict) -> dict:
            return now | {"turns_sha256": now["turns"].hexdigest(), "loss_sha256": now["loss"].hexdigest()}

        return batched(({k: row[k] for k in SUMMARY.names} for row in conversations()), SUMMARY)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"
    rows = windows.select("conv_id", "window", "text", "repeated", "loss")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(run, schema)
