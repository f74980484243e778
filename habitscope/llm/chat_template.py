"""Chat templates that escape message content to prevent injection of turn markers."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    replace,
    split,
    struct,
    substr,
    transform,
)

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `opening`, role, newline, text, `closing`, newline.

    In message text, the backslash and the two markers are escaped as a backslash followed by 0, 1
    or 2. In a role, a newline is also escaped, as a backslash followed by 3. This lets any input
    round-trip through `render` and `parse`.
    """

    opening: str = "### "
    closing: str = "</turn>"

    def __post_init__(self) -> None:
        for marker in (self.opening, self.closing):
            if not re.fullmatch(r"[^\\\n0-3][^\\\n]*", marker):
                raise ValueError(
                    f"The marker {marker!r} could be confused with an escape"
                )
        if self.opening in self.closing or self.closing in self.opening:
            raise ValueError("One marker must not contain the other")

    @property
    def turn_end(self) -> str:
        return f"{self.closing}\n"

    def escape(self, text: Column) -> Column:
        for reserved, escape_sequence in self._codes():
            text = replace(text, lit(reserved), lit(escape_sequence))
        return text

    def unescape(self, text: Column) -> Column:
        for reserved, escape_sequence in reversed(self._codes()):
            text = replace(text, lit(escape_sequence), lit(reserved))
        return text

    def render(self, role: Column, escaped_text: Column) -> Column:
        escaped_role = replace(self.escape(role), lit("\n"), lit(f"{ESCAPE}3"))
        return concat(
            lit(self.opening), escaped_role, lit("\n"), escaped_text, lit(self.turn_end)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (`role`, `text`) structs."""

        def parse_turn(rendered: Column) -> Column:
            header, body = (split(rendered, "\n", 2)[index] for index in (0, 1))
            escaped_role = substr(header, lit(len(self.opening) + 1))
            role = self.unescape(replace(escaped_role, lit(f"{ESCAPE}3"), lit("\n")))
            return struct(role.alias("role"), self.unescape(body).alias("text"))

        return transform(
            array_remove(split(formatted, rf"\Q{self.turn_end}\E"), ""), parse_turn
        )

    def _codes(self) -> list[tuple[str, str]]:
        reserved_strings = (ESCAPE, self.opening, self.closing)
        return [
            (reserved, f"{ESCAPE}{digit}")
            for digit, reserved in enumerate(reserved_strings)
        ]


CHATML = ChatTemplate("<|im_start|>", "<|im_end|>")
