"""Chat template delimiters, with escaping to prevent control string injection."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from objectframe.llm.content_parts import ATTACHMENT_TYPES


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format: ``turn_start``, role, ``role_end``, content, ``turn_end``.

    Attachments appear in the content as placeholders such as ``<|image_1|>``. ``reserved`` lists
    additional control strings that a tokenizer would treat as special tokens.

    A control string is escaped by inserting a backslash after its first character. If there are
    already backslashes at that position, one more is added, so escaping is reversible. All other
    text, including other backslashes, is left unchanged.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        if len({self.turn_start, self.role_end, self.turn_end}) < 3:
            raise ValueError("The three marks of a turn must differ")
        for control, other in product(self.controls, repeat=2):
            if len(control) < 2 or "\\" in control or "\n" in control:
                raise ValueError(
                    f"{control!r} is too short, or holds a backslash or line feed"
                )
            if control[0] in other[1:] or (
                control != other and other.startswith(control)
            ):
                raise ValueError(f"{control!r} and {other!r} could overlap in a text")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings. None of them can appear in escaped text."""
        placeholders = (f"<|{part_type}_" for part_type in ATTACHMENT_TYPES)
        return (
            self.turn_start,
            self.role_end,
            self.turn_end,
            *placeholders,
            *self.reserved,
        )

    def placeholder(self, part_type: str, number: Column) -> Column:
        return F.concat(F.lit(f"<|{part_type}_"), number.cast("string"), F.lit("|>"))

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._openers(r"\\*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._openers(r"\\+") + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of unescaped (``role``, ``text``) structs."""

        def parse_turn(turn: Column) -> Column:
            header, content = (
                F.substring_index(turn, self.role_end, side) for side in (1, -1)
            )
            role = F.substring_index(header, self.turn_start, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(content).alias("text")
            )

        turns = F.array_remove(F.split(formatted, re.escape(self.turn_end)), "")
        return F.transform(turns, parse_turn)

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Extract, unescape and concatenate the text in ``spans`` (``start``, ``length``)."""

        def extract_span(span: Column) -> Column:
            return self.unescape(F.substr(formatted, span["start"] + 1, span["length"]))

        return F.array_join(F.transform(spans, extract_span), "")

    def _openers(self, backslashes: str) -> str:
        """Build a regex for a control string's first character when followed by ``backslashes``."""
        suffixes = (
            f"(?<={re.escape(c[0])}){backslashes}{re.escape(c[1:])}"
            for c in self.controls
        )
        first_characters = re.escape(
            "".join(sorted({control[0] for control in self.controls}))
        )
        return f"([{first_characters}])(?={'|'.join(suffixes)})"
