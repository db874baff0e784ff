"""Chat templates that render conversation turns as text and parse that text back into turns."""

import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

# Content is escaped with numeric character references. Text that already looks like one has its & escaped.
_CHAR_REFERENCE_PATTERN = re.compile(r"&#([0-9]{1,6});")
_REFERENCE_CHARACTERS = frozenset("&#;0123456789")


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A parsed turn and the span of its escaped text, as end-exclusive code point offsets."""

    turn: Turn
    start: int
    end: int


class MalformedChatError(ValueError):
    """Raised when text doesn't conform to the template's grammar."""


def unescape(content: str) -> str:
    return _CHAR_REFERENCE_PATTERN.sub(lambda found: chr(int(found[1])), content)


class ChatTemplate:
    """Wraps each turn in the opening and closing control strings of its role.

    Roles missing from ``markers`` are written by name, using the three delimiters in ``other_role``: before the
    role name, between the name and the text, and after the text.
    """

    def __init__(
        self, markers: Mapping[str, tuple[str, str]], other_role: tuple[str, str, str]
    ):
        self._markers = dict(markers)
        self._other_role = other_role
        self._opened_by = {
            opening: (role, closing) for role, (opening, closing) in markers.items()
        }
        self.control_strings = sorted(
            {*other_role, *(marker for pair in markers.values() for marker in pair)}
        )
        marker_chars = "".join(self.control_strings)
        if len({other_role[0], *self._opened_by}) <= len(markers):
            raise ValueError("every role needs an opening string of its own")
        if "" in self.control_strings or _REFERENCE_CHARACTERS & set(marker_chars):
            raise ValueError(
                "control strings must not be empty, nor hold a digit or one of &#;"
            )

        control_pattern = "|".join(
            map(re.escape, sorted(self.control_strings, key=len, reverse=True))
        )
        reference_pattern = r"&(?=#[0-9]{1,6};)"
        self._control = re.compile(control_pattern)
        # What is escaped at each level: nothing, the first character of each control string, or all their characters.
        # The last level handles content that forms a control string only when combined with an adjacent marker.
        escape_patterns = [
            "(?!)",
            f"{reference_pattern}|(?={control_pattern}).",
            f"{reference_pattern}|[{re.escape(marker_chars)}]",
        ]
        self._escape_levels = [
            re.compile(pattern, re.DOTALL) for pattern in escape_patterns
        ]

    def parse(self, chat: str) -> Iterator[ParsedTurn]:
        """Parse turns from left to right without backtracking, matching the longest control string at each position."""
        position = 0

        def read_until(expected: str) -> tuple[str, int, int]:
            nonlocal position
            start, match = position, self._control.search(chat, position)
            if not match or match[0] != expected:
                raise MalformedChatError(
                    f"expected {expected!r} as the next control string after position {start}"
                )
            position = match.end()
            return unescape(chat[start : match.start()]), start, match.start()

        while position < len(chat):
            opening = self._control.match(chat, position)
            if not opening or (
                opening[0] not in self._opened_by and opening[0] != self._other_role[0]
            ):
                raise MalformedChatError(f"expected a turn at position {position}")
            position = opening.end()
            role, closing = self._opened_by.get(opening[0]) or (
                read_until(self._other_role[1])[0],
                self._other_role[2],
            )
            text, start, end = read_until(closing)
            yield ParsedTurn(Turn(role, text), start, end)

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[ParsedTurn], int]:
        """Render turns so they round-trip exactly. Return the text, the parsed turns and the number of escaped turns.

        Turns are first rendered unescaped. While the parsed turns differ from the input, the first mismatched turn is
        rendered again at the next escape level.
        """
        escape_levels = [self._least_level(turn) for turn in turns]
        while True:
            chat = "".join(map(self._write, turns, escape_levels))
            matched_turns, is_exact_match = self._compare(chat, turns)
            if is_exact_match:
                return chat, matched_turns, sum(level > 0 for level in escape_levels)
            escape_levels[min(len(matched_turns), len(turns) - 1)] += 1

    def _least_level(self, turn: Turn) -> int:
        """Find a turn's minimum escape level in isolation, to avoid reparsing the whole chat for each conflict."""
        level = 0
        while not self._compare(self._write(turn, level), [turn])[1]:
            level += 1
        return level

    def _compare(
        self, chat: str, turns: Sequence[Turn]
    ) -> tuple[list[ParsedTurn], bool]:
        """Parse ``chat`` and return the prefix that matches ``turns``, and whether the whole chat matches exactly."""
        matched_turns: list[ParsedTurn] = []
        try:
            for parsed in self.parse(chat):
                if (
                    len(matched_turns) == len(turns)
                    or parsed.turn != turns[len(matched_turns)]
                ):
                    return matched_turns, False
                matched_turns.append(parsed)
        except MalformedChatError:
            return matched_turns, False
        return matched_turns, len(matched_turns) == len(turns)

    def _write(self, turn: Turn, level: int) -> str:
        if level == len(self._escape_levels):
            raise MalformedChatError(
                "the template is ambiguous: its control strings run into each other"
            )
        role, text = (
            (
                self._escape_levels[level].sub(_to_char_reference, field)
                if level
                else field
            )
            for field in turn
        )
        if turn.role in self._markers:
            opening, closing = self._markers[turn.role]
            return f"{opening}{text}{closing}"
        opening, separator, closing = self._other_role
        return f"{opening}{role}{separator}{text}{closing}"


def _to_char_reference(found: re.Match) -> str:
    return f"&#{ord(found[0])};"


INSTRUCT = ChatTemplate(
    {
        "system": ("<<SYS>>", "<</SYS>>"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("<s>", "</s>"),
    },
    other_role=("[ROLE]", "[TEXT]", "[/ROLE]"),
)
