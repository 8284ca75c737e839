"""Token counts that follow edits without encoding whole texts again.

A document's text is cut into leaves of whole pre-tokens, and a segment tree keeps the sums of
characters and tokens over them.  An edit finds its leaves by descending the tree, only these are
encoded again (with a neighbour where the cut between them no longer parts pre-tokens), and only
the sums above them change.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import packed, row_and, unpacked
from starmart.llm.tokens import tokenizer
from starmart.llm.words import slices
from starmart.sources.tables import read_table

LEAF_CHARS = 1024
# A space between characters that are no spaces always begins a pre-token.
_CUT = re.compile(r"(?<=\S) (?=\S)")
Edit = tuple[int, int, str]


class TokenTree:
    """A text in leaves, with sums of their characters and tokens."""

    def __init__(self, text: str, count: Callable[[str], int], leaf_chars: int = LEAF_CHARS):
        self.count, self.encoded = count, 0
        cuts = [0]
        while cut := _CUT.search(text, cuts[-1] + leaf_chars):
            cuts.append(cut.start())
        self.leaves = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * 2 * self.size, [0] * 2 * self.size
        for at, leaf in enumerate(self.leaves, self.size):
            self.chars[at], self.tokens[at] = len(leaf), count(leaf)
        for at in range(self.size - 1, 0, -1):
            self._sum(at)

    def _sum(self, at: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[at] = sums[2 * at] + sums[2 * at + 1]

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        at = leaf + self.size
        self.chars[at], self.tokens[at] = chars, tokens
        while at := at // 2:
            self._sum(at)

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf begins; the text's end is in the last."""
        at, start = 1, 0
        while at < self.size:
            at *= 2
            if position >= start + self.chars[at] and self.chars[at + 1]:
                start += self.chars[at]
                at += 1
        return at - self.size, start

    @property
    def total(self) -> int:
        return self.tokens[1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def edit(self, edits: list[Edit]) -> None:
        """Replace (start, stop, text) spans, which do not overlap and refer to the text as it is."""
        touched = set()
        for start, stop, new in sorted(edits, reverse=True):
            first, begin = self.find(start)
            last, _ = self.find(max(start, stop - 1))
            old = "".join(self.leaves[first : last + 1])
            self.leaves[first : last + 1] = [old[: start - begin] + new + old[stop - begin :], *[""] * (last - first)]
            touched.update(range(first, last + 1))
            for leaf in range(first, last + 1):
                self._set(leaf, len(self.leaves[leaf]), self.tokens[leaf + self.size])
        for leaf in sorted(touched, reverse=True):
            self._join(leaf, touched)
        for leaf in touched:
            self._set(leaf, len(self.leaves[leaf]), self.count(self.leaves[leaf]))
            self.encoded += len(self.leaves[leaf])

    def _join(self, leaf: int, touched: set[int]) -> None:
        """Join a changed leaf with its neighbours unless the cuts between them still part pre-tokens."""
        after = next((i for i in range(leaf + 1, len(self.leaves)) if self.leaves[i]), None)
        before = next((i for i in range(leaf - 1, -1, -1) if self.leaves[i]), None)
        for left, right in ((leaf, after), (before, leaf if self.leaves[leaf] else after)):
            if left is None or right is None or not self.leaves[left] or not self.leaves[right]:
                continue
            if not _CUT.match(self.leaves[left][-1] + self.leaves[right][:2], 1):
                self.leaves[left] += self.leaves[right]
                self.leaves[right] = ""
                touched.update((left, right))


def repeated_lines(text: str) -> list[Edit]:
    """Edits that drop every line (with its line break) that equals an earlier one and holds a word."""
    seen, edits, start = set(), [], 0
    for line in text.split("\n"):
        stop = start + len(line)
        if line in seen and not line.isspace() and line:
            edits.append((max(0, start - 1), stop, ""))
        seen.add(line)
        start = stop + 1
    return edits


def count_tokens(
    documents: DataFrame, edits: Callable[[str], list[Edit]], id_column: str = "doc_id", text_column: str = "text",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each text's tokens, apply ``edits`` to it and update the count.

    Returns every input row and column; the text becomes the edited one, and ``n_tokens``,
    ``n_edits``, ``n_tokens_edited`` and ``n_chars_encoded`` (long; characters encoded again) are
    added, in the place of columns of these names.  A null text counts as an empty one.
    """
    rows = packed(documents, id_column, text_column)
    added = ["n_tokens", "n_edits", "n_tokens_edited", "n_chars_encoded"]

    def run(batches):
        encode = tokenizer(tokenizer_dir).ids
        for batch in slices(batches, "body"):
            out = []
            for text in batch.column("body").to_pylist():
                tree = TokenTree(text or "", lambda part: len(encode(part)) // 4)
                before, changes = tree.total, edits(text or "")
                tree.edit(changes)
                out.append((tree.text, before, len(changes), tree.total, tree.encoded))
            texts, *counts = zip(*out)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string()), *map(pa.array, counts)], ["row", "edited", *added])

    out = rows.select("row", "body").mapInArrow(run, row_and(rows, "edited string, " + ", ".join(f"{c} long" for c in added)))
    return unpacked(out, documents.columns, **{text_column: F.col("edited")}, **{c: F.col(c) for c in added})


def tokens_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its tokens, and its tokens once lines that repeat an earlier line are dropped."""
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), repeated_lines).drop("text")
