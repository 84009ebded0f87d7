"""Locate turn spans in the output of a black-box chat template.

The conversation is rendered incrementally, and the text added by each rendering is the new turn.
Rendering that turn again with placeholder content identifies its content span.

Some templates rewrite history, for example by stripping reasoning from earlier answers. This
invalidates the earlier spans, so the output before the rewrite is emitted as a separate rendering,
and each turn is located in the last rendering that contains it unmodified.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

Message = Mapping[str, str]
Template = Callable[[Sequence[Message]], str]
_CONTENT_PLACEHOLDERS = ("1", "2")


class TurnSpan(NamedTuple):
    """Code point offsets of a turn and its content. `position` is the zero-based turn index."""

    position: int
    role: str
    start: int
    stop: int
    content_start: int
    content_stop: int


class Rendering(NamedTuple):
    text: str
    turns: list[TurnSpan]


def locate_turns(
    template: Template, messages: Sequence[Message]
) -> Iterator[Rendering]:
    """Yield one rendering, plus another each time a new turn rewrites earlier turns.

    A closing suffix that only moves from the end of one turn to the next is not a rewrite.
    """
    previous_text, turns = "", []
    for position, message in enumerate(messages):
        history = messages[:position]
        text = template([*history, message])
        probes = [
            template([*history, {**message, "content": placeholder}])
            for placeholder in _CONTENT_PLACEHOLDERS
        ]
        start = _common_prefix_length(previous_text, text)
        if turns and start < turns[-1].content_stop:
            yield Rendering(previous_text, turns)
            turns = []
        elif turns:
            turns[-1] = turns[-1]._replace(stop=start)
        content_span = _find_content_span(text, probes)
        start = min(start, *content_span)
        turns.append(
            TurnSpan(position, message["role"], start, len(text), *content_span)
        )
        previous_text = text
    yield Rendering(previous_text, turns)


def _find_content_span(text: str, probes: list[str]) -> tuple[int, int]:
    """Return the span of `text` between the prefix and suffix it shares with both probes."""
    start = min(_common_prefix_length(text, probe) for probe in probes)
    reversed_tail = text[start:][::-1]
    return start, len(text) - min(
        _common_prefix_length(reversed_tail, probe[start:][::-1]) for probe in probes
    )


def _common_prefix_length(first: str, second: str) -> int:
    """Find the first mismatch by binary search, so long substrings are compared in one call."""
    low, high = 0, min(len(first), len(second))
    while low < high:
        middle = (low + high + 1) // 2
        if first.startswith(second[low:middle], low):
            low = middle
        else:
            high = middle - 1
    return low
