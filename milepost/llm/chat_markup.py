"""A ChatML-style chat template with reversible escaping of special tokens."""

import re
from collections.abc import Mapping, Sequence

_START, _END = "<|im_start|>", "<|im_end|>\n"
_ESCAPE_PATTERN = re.compile(r"\\(.)")


def render(messages: Sequence[Mapping[str, str]]) -> str:
    """Render each message's `role` and `content`, escaped to prevent delimiter injection."""
    return "".join(
        f"{_START}{_escape_role(message['role'])}\n{escape(message['content'])}{_END}"
        for message in messages
    )


def parse(text: str) -> list[tuple[str, str]]:
    """Parse the output of `render` into (role, content) pairs."""
    prefix, *turns = text.split(_START)
    if prefix or not all(turn.endswith(_END) for turn in turns):
        raise ValueError("The text is not a row of marked turns.")
    escaped_pairs = (turn.removesuffix(_END).split("\n", 1) for turn in turns)
    return [(unescape(role), unescape(content)) for role, content in escaped_pairs]


def escape(content: str) -> str:
    """Escape backslashes and the `<|` prefix shared by all special tokens."""
    return content.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(content: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], content
    )


def _escape_role(role: str) -> str:
    return escape(role).replace("\n", "\\n")
