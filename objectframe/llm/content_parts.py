"""Typed content parts of a chat turn, and visitors that convert them to column expressions."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ATTACHMENT_TYPES = ("image", "audio", "document")

_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PART_SCHEMA = (
    f"struct<{', '.join(f'{name}: {type_}' for name, type_ in _FIELDS.items())}>"
)


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a ``PART_SCHEMA`` struct of type ``part_type``. Omitted fields are null."""
    if unknown_fields := fields.keys() - _FIELDS.keys():
        raise ValueError(f"A part has no fields {sorted(unknown_fields)}")
    fields = {"type": F.lit(part_type), **fields}
    return F.struct(
        *(
            fields.get(name, F.lit(None)).cast(type_).alias(name)
            for name, type_ in _FIELDS.items()
        )
    )


class PartVisitor(ABC):
    """Builds an expression that dispatches on part type. Unknown types are treated as text."""

    def visit(self, part: Column) -> Column:
        return (
            F.when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class AttachmentTokenCounter(PartVisitor):
    """Counts the tokens a model's encoders produce for an attachment. Returns null for text.

    An image uses one token per square patch. Dimensions, durations and page counts that are null,
    non-positive or implausibly large fall back to their defaults.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    default_pixels: int = 448
    default_seconds: float = 30.0
    default_pages: int = 1

    def text(self, part: Column) -> Column:
        return F.lit(None).cast("long")

    def image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            F.ceil(
                _measure_or_default(part[dimension], self.default_pixels)
                / self.patch_pixels
            )
            for dimension in ("width", "height")
        )
        return patch_cols * patch_rows

    def audio(self, part: Column) -> Column:
        return F.ceil(
            _measure_or_default(part["seconds"], self.default_seconds)
            * self.tokens_per_second
        )

    def document(self, part: Column) -> Column:
        return (
            _measure_or_default(part["pages"], self.default_pages).cast("long")
            * self.tokens_per_page
        )


def _measure_or_default(value: Column, default: float) -> Column:
    return F.when((value > 0) & (value < 1 << 24), value).otherwise(default)
