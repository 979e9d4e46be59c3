"""Encode long texts quickly by encoding each distinct part once.

Subword tokenizers never join a word with a space that follows it: a space
after a character that isn't white space always starts a new token.  A text's
ids are therefore its parts' ids in a row, and natural text repeats its parts
so often that most of them are found in a table.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

import numpy as np

from eventlens.workers import ship_with_tasks

ship_with_tasks(__name__)

_CUT = re.compile(r"(?<=\S)(?= )")
_AFTER_BREAK = re.compile(r"\s ")
_ASCII_BREAKS = tuple(f"{c} " for c in " \n\t\r\v\f\x1c\x1d\x1e\x1f")


def cut(text: str) -> list[str]:
    """The text's parts without the one space that starts every part but the
    first.  An empty part is a space alone."""
    breaks = any(b in text for b in _ASCII_BREAKS) if text.isascii() else _AFTER_BREAK.search(text)
    if breaks or text[:1] == " ":
        first, *rest = _CUT.split(text)
        return [first, *(part[1:] for part in rest)]
    return text.split(" ")


def one_thread() -> None:
    """Keep the tokenizers library to the one core that Spark gives a task; its
    threads would each hold memory of their own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"


class PartEncoder:
    """Encodes whole texts with ``encode``, which maps parts to their ids.

    The table of known parts is emptied when it holds ``most`` of them, so
    memory stays bounded whatever the texts hold.

    ``starts`` says for every id whether its token begins with a space.  With
    it, new parts are encoded ``TOGETHER`` as one text and their ids are cut
    there, which takes a third of the time.
    """

    TOGETHER = 64

    def __init__(
        self, encode: Callable[[Sequence[str]], list[list[int]]], lead: str = "", most: int = 200_000,
        starts: np.ndarray | None = None,
    ):
        self.encode, self.lead, self.most, self.starts = encode, lead, most, starts
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = self.first if not lead else {}

    def _learn(self, known: dict[str, bytes], parts: set[str], lead: str) -> None:
        new = [part for part in parts if part not in known]
        if self.starts is not None and known is self.later:
            new = self._learn_together(known, new)
        known.update(zip(new, (np.array(ids, np.int32).tobytes() for ids in self.encode([lead + part for part in new]))))

    def _learn_together(self, known: dict[str, bytes], new: list[str]) -> list[str]:
        """Learn parts that a space may follow and that hold none; returns
        those left to encode alone."""
        alone, plain = [], []
        for part in new:
            (plain if part and " " not in part and not part[-1].isspace() else alone).append(part)
        groups = [plain[i : i + self.TOGETHER] for i in range(0, len(plain), self.TOGETHER)]
        # Few groups at a time, since the library's results take much memory.
        for i in range(0, len(groups), self.TOGETHER):
            some = groups[i : i + self.TOGETHER]
            for group, found in zip(some, self.encode([self.lead + " ".join(group) for group in some])):
                ids = np.array(found, np.int32)
                cuts = np.flatnonzero(self.starts[ids])
                if len(cuts) != len(group) or cuts[0]:
                    # A part holds the mark that stands for a space, or a token took the space in.
                    alone += group
                    continue
                data, ends = ids.tobytes(), [*(4 * cuts[1:]).tolist(), 4 * len(ids)]
                known.update(zip(group, map(data.__getitem__, map(slice, (4 * cuts).tolist(), ends))))
        return alone

    def __call__(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """One int32 array of ids per text; NULL and empty texts have none."""
        whole = [cut(text) if text else [] for text in texts]
        # Both tables may be one, so neither is emptied once parts are learnt.
        for known in (self.first, self.later):
            if len(known) > self.most:
                known.clear()
        self._learn(self.later, {part for parts in whole for part in parts[1:]}, self.lead)
        self._learn(self.first, {parts[0] for parts in whole if parts}, "")
        later = self.later
        return [
            np.frombuffer(self.first[parts[0]] + b"".join([later[part] for part in parts[1:]]) if parts else b"", np.int32)
            for parts in whole
        ]
