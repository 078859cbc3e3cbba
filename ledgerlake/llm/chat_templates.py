"""A chat template that delimits every turn and can be parsed back losslessly.

    <s>[SYS] Be brief. [/SYS][INST] Hello [/INST][REPLY] Hi</s>[ROLE] tool [/ROLE] 42</s>

Texts and role names are escaped by doubling backslashes and inserting a backslash after the first character of each
control string. Any control string in the output therefore comes from the template itself.
"""

import re
from collections.abc import Callable, Sequence

Turn = tuple[str, str]
"""A (role, text) pair."""
Template = Callable[[Sequence[Turn]], str]

CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[SYS]",
    "[/SYS]",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[ROLE]",
    "[/ROLE]",
)
_ROLE_DELIMITERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("[REPLY] ", "</s>"),
}
_TURN_PREFIX_PATTERN = re.compile(
    r"\[(?:SYS|INST|REPLY)\] |\[ROLE\] (.*?) \[/ROLE\] ", re.DOTALL
)
_ROLE_BY_PREFIX = {prefix: role for role, (prefix, _) in _ROLE_DELIMITERS.items()}


def escape(text: str) -> str:
    text = text.replace("\\", "\\\\")
    if "<" in text or "[" in text:
        for control in CONTROL_STRINGS:
            text = text.replace(control, f"{control[0]}\\{control[1:]}")
    return text


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def _get_delimiters(role: str) -> tuple[str, str]:
    return _ROLE_DELIMITERS.get(role) or (f"[ROLE] {escape(role)} [/ROLE] ", "</s>")


def render_instructions(turns: Sequence[Turn]) -> str:
    return "".join(
        ["<s>", *[escape(text).join(_get_delimiters(role)) for role, text in turns]]
    )


def parse_instructions(formatted: str) -> list[Turn]:
    """Parse ``render_instructions`` output, or a part of it that starts at a turn boundary, into turns."""
    turns = []
    pos = len("<s>") if formatted.startswith("<s>") else 0
    while pos < len(formatted):
        prefix_match = _TURN_PREFIX_PATTERN.match(formatted, pos)
        if not prefix_match:
            raise ValueError(f"No turn starts at character {pos}.")
        role = _ROLE_BY_PREFIX.get(prefix_match[0]) or unescape(prefix_match[1])
        suffix = _get_delimiters(role)[1]
        end = formatted.index(suffix, prefix_match.end())
        turns.append((role, unescape(formatted[prefix_match.end() : end])))
        pos = end + len(suffix)
    return turns
