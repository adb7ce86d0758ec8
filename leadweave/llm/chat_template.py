"""The chat template: ``<|im_start|>role``, a newline, the text, ``<|im_end|>``, a newline.

To prevent marker injection, every ``<|`` in the text is escaped with a backslash between the two
characters. Pairs already separated by backslashes get one more. Roles are percent-encoded.
"""

import re
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_ESCAPED = r"[^<]*(?:<(?!\|)[^<]*)*"
_TURN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n({_ESCAPED}){re.escape(TURN_END)}\n"
)


def format_role_header(role: str) -> str:
    """Return the percent-encoded role line that follows a turn's start marker."""
    return f"{quote(role, safe='')}\n"


def escape(text: str) -> str:
    """Escape ``text`` so that it contains no control markers."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`, restoring the exact original text."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(conversation: str) -> list[dict[str, str]]:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""
    turns = _TURN.findall(conversation)
    return [{"role": unquote(role), "text": unescape(text)} for role, text in turns]
