"""Extract names and their assigned literals from source code and configuration files in most syntaxes.

A single lexer handles:

- operators: `name = "x"`, `name: str = 'x'`, `name := x`, `"name": "x"`, `:name => "x"`, `settings["name"] = "x"`;
- declarations and options: `#define NAME "x"`, `ENV NAME x`, `--name x`;
- accessors: `setProperty("name", "x")`, `getenv("NAME", "x")`;
- markup and key-value entries: `<name>x</name>`, `key="name" value="x"`, YAML block scalars;
- assignments nested in strings: `"Server=a;Name=x"`, `scheme://user:x@host`.

Constants are propagated in source order through plain references, `+` concatenation and `$NAME`,
`${NAME}` or `{name}` interpolation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

_IDENTIFIER = r"[A-Za-z_][\w.-]*+"
_OPERATOR = rf"""
    :[ \t]++ (?P<annotation>[&\w.\[\]<>]++) [ \t]++=
    | := | => | =(?!=)
    | :(?! [:/] | [ \t]*+ {_IDENTIFIER} =[^=\s] )  # A colon may just introduce another assignment.
"""
# Also match names with no operator after them, so that each is scanned only once.
_TARGET_PATTERN = re.compile(
    rf"""(?<![\w-]) (?: (?:\#define|ENV|setenv)[ \t]++ | -- ) (?P<declared>{_IDENTIFIER}) [ \t]++ (?![-=:])
       | (?<!\w)(?P<name>{_IDENTIFIER}) (?P<operator>["'\]]{{0,2}}+ [ \t]*+ (?:{_OPERATOR}) [ \t]*+)?
       | (?<=\() ["'](?P<argument>{_IDENTIFIER})["'] [ \t]*+ , \s*+
       | <(?P<element>{_IDENTIFIER})>(?P<content>[^<>\s]++)</
       | :// [^\s:/@"']*+ : (?P<login>[^\s/@"']++) @""",
    re.VERBOSE | re.ASCII,
)
# Every assignment contains one of these markers, so text without any can skip lexing.
_ASSIGNMENT_MARKERS = ("=", ":", "</", "--", '("', "('", "#define", "ENV", "setenv")
_ACCESSOR_PATTERN = re.compile(r"(?i)\b(?:define|get|put|set)\w*\($")
_MAX_ACCESSOR_LENGTH = 40
_OPERAND_PATTERNS = [
    re.compile(pattern, re.VERBOSE)
    for pattern in (
        r"""[bfru]{0,2} (?P<quote>"{3}|'{3}) (?P<quoted>(?s:\\.|(?!(?P=quote))[^\\])*+) (?P=quote)""",
        r"""[bfru]{0,2} (?P<quote>["'`]) (?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote)""",
        r"""[|>][+-]? [ \t]*+ \r?\n (?P<indent>[ ]++) (?P<quoted>[^\r\n]++ (?:\r?\n (?P=indent) [^\r\n]*+)*+)""",
        r"""(?P<bare>(?:\$\{\w++\}|[^\s"'`,;&()\[\]{}<>])++) (?P<call>[(\[])?""",
    )
]
_CONCAT_PATTERN = re.compile(r"[ \t]*\+\s*")
_PLACEHOLDER_PATTERN = re.compile(r"\$?\{(\w+)\}|\$([A-Za-z_]\w*)", re.ASCII)
# Recursion limit for nested strings. A fixed depth keeps the running time linear in the text length.
_MAX_NESTING_DEPTH = 2


class Literal(NamedTuple):
    start: int
    end: int
    quoted: bool


class Assignment(NamedTuple):
    """An assignment's name, optional type annotation, literals and indices of earlier assignments it references."""

    name: str
    annotation: str
    literals: list[Literal]
    uses: list[int]


def _iter_operands(text: str, position: int, end: int) -> Iterator[re.Match]:
    """Yield the operands of the concatenation at `position`. Each match's `lastgroup` identifies its kind."""
    while operand := next(
        filter(
            None, (pattern.match(text, position, end) for pattern in _OPERAND_PATTERNS)
        ),
        None,
    ):
        yield operand
        if not (concat_match := _CONCAT_PATTERN.match(text, operand.end(), end)):
            return
        position = concat_match.end()


def _is_assignment(target: re.Match) -> bool:
    if target.lastgroup == "argument":
        return bool(
            _ACCESSOR_PATTERN.search(
                target.string,
                max(target.start() - _MAX_ACCESSOR_LENGTH, 0),
                target.start(),
            )
        )
    return target.lastgroup != "name"


class _Lexer:
    """Collects assignments in `found`, with `defined` mapping each name to the index of its latest assignment."""

    def __init__(self, text: str):
        self.text = text
        self.found: list[Assignment] = []
        self.defined: dict[str, int] = {}

    def read(self, position: int, end: int, remaining_depth: int) -> None:
        if not any(
            self.text.find(marker, position, end) >= 0 for marker in _ASSIGNMENT_MARKERS
        ):
            return
        while target := next(
            filter(_is_assignment, _TARGET_PATTERN.finditer(self.text, position, end)),
            None,
        ):
            if target.lastgroup in ("content", "login"):
                operands = [target]
            else:
                operands = list(_iter_operands(self.text, target.end(), end))
            position = [target, *operands][-1].end()
            assignment = Assignment(
                self._name(target), target["annotation"] or "", [], []
            )
            for operand in operands:
                self._add_term(assignment, operand)
            self.defined[assignment.name] = len(self.found)
            self.found.append(assignment)
            for start, stop, quoted in (
                tuple(assignment.literals) if remaining_depth else ()
            ):
                if quoted or "://" in self.text[start:stop]:
                    self.read(start, stop, remaining_depth - 1)

    def _name(self, target: re.Match) -> str:
        """Resolve the target's name. An entry's `value` takes its name from the preceding `name` or `key`."""
        if target["login"]:
            return "password"
        name = (
            target["name"]
            or target["declared"]
            or target["argument"]
            or target["element"]
        )
        if name.lower() == "value" and self.found:
            previous = self.found[-1]
            if previous.name.lower() in ("name", "key") and len(previous.literals) == 1:
                start, end, _ = previous.literals[0]
                if re.fullmatch(_IDENTIFIER, self.text[start:end]):
                    previous.literals.clear()
                    return self.text[start:end]
        return name

    def _add_term(self, assignment: Assignment, operand: re.Match) -> None:
        kind = operand.lastgroup
        index_by_name = self.defined
        value = operand[kind]
        if kind == "call":
            return
        if kind == "bare" and all(name in index_by_name for name in value.split("+")):
            assignment.uses.extend(index_by_name[name] for name in value.split("+"))
            return
        placeholder_names = (
            braced or plain for braced, plain in _PLACEHOLDER_PATTERN.findall(value)
        )
        assignment.uses.extend(
            index_by_name[name] for name in placeholder_names if name in index_by_name
        )
        if _PLACEHOLDER_PATTERN.sub("", value):
            assignment.literals.append(
                Literal(*operand.span(kind), quoted=kind != "bare")
            )


def parse_assignments(text: str) -> list[Assignment]:
    """Parse the assignments in `text` in source order. A reference resolves to the name's latest assignment."""
    lexer = _Lexer(text)
    lexer.read(0, len(text), _MAX_NESTING_DEPTH)
    return lexer.found
