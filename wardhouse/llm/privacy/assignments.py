"""Extract assignments from source code and configuration, with constant propagation.

The lexer is language-agnostic and recognises syntax common to most languages: ``name = value``
and its variants with ``:``, ``:=``, ``=>`` and ``+=``; quoted, subscripted and typed names;
``#define``; XML elements; and ``name`` and ``value`` given as two separate settings. A value is a
concatenation of strings, unquoted tokens and references to previously assigned names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

_ASSIGNMENT_TARGET = re.compile(
    r"""
      <(?P<element>[A-Za-z_][\w.-]*)>[ \t]*(?P<content>[^<\s][^<\n]*)</
    | \#define[ \t]+(?P<macro>\w+)[ \t]+
    | (?<![\w.$-]) (?:\$|--?)? (?P<name>[A-Za-z_][\w.-]*) ["']?\]? [ \t]*
      (?: :[ \t]*[A-Za-z_&][\w.\[\]]*[ \t]+(?==) )?
      (?P<operator> := | => | \+= | =(?!=) | :(?![:/]) ) [ \t]* (?=\S)
    """,
    re.VERBOSE,
)
_TERM = re.compile(
    r"""
      (?P<prefix>[bfruBFRU]{0,2})
      (?: (?P<fence>"{3}|'{3}) (?P<block>(?s:.*?)) (?P=fence)
        | (?P<quote>["'`]) (?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*) (?P=quote) )
    | \$\{(?P<reference>[\w.-]+)\}
    | (?P<bare>(?:[^\s"'`,;&()\[\]{}<>+]|\+(?!["'`]))+)
    """,
    re.VERBOSE,
)
_CONCATENATION = re.compile(r"[ \t]*\+\s*|[ \t]+\.[ \t]+")
_STATEMENT_END = re.compile(r"""[ \t]*(?:$|[\r\n,;&#)}"'])""")
_IDENTIFIER = re.compile(r"\$\w+|[A-Za-z_.]+")
_INTERPOLATION = re.compile(r"\$\{([\w.-]+)\}|\$([A-Za-z_]\w*)")
_FORMAT_FIELD = re.compile(r"\{([\w.]+)\}")


@dataclass(frozen=True, eq=False)
class Constant:
    """A constant value: the literal at ``span`` in the text, or the concatenation of ``parts``.

    The full string is never built, since repeated self-concatenation can grow it exponentially.
    """

    length: int
    alphabet: frozenset[str]
    span: tuple[int, int] | None = None
    parts: tuple[Constant, ...] = ()


def find_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield ``(name, constant)`` for each constant assignment, in source order."""
    return _Lexer(text).scan(0, len(text))


def _concat_constants(parts: list[Constant]) -> Constant:
    length = min(sum(part.length for part in parts), 2**31)
    return Constant(
        length, frozenset().union(*(p.alphabet for p in parts)), parts=tuple(parts)
    )


class _Lexer:
    def __init__(self, text: str):
        self._text = text
        self._constants: dict[str, Constant] = {}

    def scan(self, position: int, end: int) -> Iterator[tuple[str, Constant]]:
        """Yield the assignments in a range of the text, including those inside string literals."""
        setting_name = None
        while target := _ASSIGNMENT_TARGET.search(self._text, position, end):
            name = target["name"] or target["element"] or target["macro"]
            if target["element"]:
                content = self._literal(*target.span("content"))
                parts = [content]
                string_spans = []
                position = target.end()
            else:
                parts, string_spans, position = self._value(target, end)
            if target["operator"] == "+=":
                parts = self._known(name) + parts
            if name.lower() == "value" and setting_name:
                name = setting_name
            is_setting_name = (
                name.lower() in ("name", "key") and len(parts) == 1 and parts[0].span
            )
            setting_name = (
                self._text[slice(*parts[0].span)] if is_setting_name else None
            )
            self._constants.pop(name, None)
            if parts:
                self._constants[name] = _concat_constants(parts)
                yield name, self._constants[name]
            for span in string_spans:
                yield from _Lexer(self._text).scan(*span)

    def _value(
        self, target: re.Match, end: int
    ) -> tuple[list[Constant], list[tuple[int, int]], int]:
        """Parse an assigned value and return its constant parts, string spans and end offset."""
        parts = []
        string_spans = []
        position = target.end()
        has_leading_space = self._text[position - 1] in " \t"
        next_target = has_leading_space and _ASSIGNMENT_TARGET.match(
            self._text, position, end
        )
        if next_target and not next_target[0].endswith(":"):
            return parts, string_spans, position
        while term := _TERM.match(self._text, position, end):
            position = term.end()
            if term["reference"]:
                parts += self._known(term["reference"])
            elif term["bare"]:
                parts += self._bare(term, target, end)
            else:
                string_spans.append(term.span("block" if term["fence"] else "string"))
                parts += self._string(
                    *string_spans[-1], formatted="f" in term["prefix"].lower()
                )
            if not (operator := _CONCATENATION.match(self._text, position, end)):
                break
            position = operator.end()
        return parts, string_spans, position

    def _bare(self, term: re.Match, target: re.Match, end: int) -> list[Constant]:
        """Resolve an unquoted token as a reference or literal. Other code or prose has no value."""
        if self._text.startswith(("(", "["), term.end()):
            return []
        names = [name.removeprefix("$") for name in term[0].split("+")]
        if all(name in self._constants for name in names):
            return [self._constants[name] for name in names]
        has_leading_space = target[0][-1] in " \t"
        in_code = has_leading_space and target["operator"] != ":"
        if _IDENTIFIER.fullmatch(term[0]) and (in_code or term[0].startswith("$")):
            return []
        if has_leading_space and not _STATEMENT_END.match(self._text, term.end(), end):
            return []
        return [self._literal(*term.span())]

    def _string(self, start: int, end: int, formatted: bool) -> list[Constant]:
        """Split a string into its literal segments and interpolated constants."""
        parts = []
        field_pattern = _FORMAT_FIELD if formatted else _INTERPOLATION
        for field in field_pattern.finditer(self._text, start, end):
            resolved = self._known(field[field.lastindex])
            if resolved or field[0].endswith("}"):
                parts += [self._literal(start, field.start()), *resolved]
                start = field.end()
        return [part for part in (*parts, self._literal(start, end)) if part.length]

    def _literal(self, start: int, end: int) -> Constant:
        return Constant(end - start, frozenset(self._text[start:end]), (start, end))

    def _known(self, name: str) -> list[Constant]:
        return [self._constants[name]] if name in self._constants else []
