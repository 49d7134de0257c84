"""Parser and syntax tree for the chat template language, a small subset of Jinja syntax.

* ``{{ value }}`` writes a value, and ``{# ... #}`` is a comment. A ``-`` inside a delimiter strips adjacent whitespace.
* ``{% if %}``, ``{% elif %}``, ``{% else %}`` and ``{% endif %}`` define conditionals.
* ``{% for message in messages %}`` to ``{% endfor %}`` is rendered once per turn.
* ``{% generation %}`` to ``{% endgeneration %}`` marks the text a model is trained to generate.
* Values are strings, integers, ``true``, ``false``, lists and names. The operators, from lowest to highest precedence,
  are ``a if b else c``, ``or``, ``and``, ``not``, comparisons and ``in`` or ``not in``, ``+`` and ``-``, ``~``, ``%``
  and ``| filter``. ``x % 0`` evaluates to ``x``.
* ``message['role']`` is equivalent to ``message.role``, and ``message.content`` is an alias for ``message.text``.

There are no function calls, and dotted names do not perform attribute access, so templates cannot reach Python objects.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

_STRING_PATTERN = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
_TAG_BODY_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_PATTERN = re.compile(
    rf"(\{{\{{{_TAG_BODY_PATTERN}\}}\}}|\{{%{_TAG_BODY_PATTERN}%\}}|\{{#.*?#\}})",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|[0-9]+|\w+|[=!<>]=|\S", re.DOTALL)
_STRING_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
_OPERATOR_PRECEDENCE = [
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-"),
    ("~",),
    ("%",),
]


class TemplateError(ValueError):
    """Raised when a template cannot be compiled."""


class Constant(NamedTuple):
    value: object


class Name(NamedTuple):
    path: tuple[str, ...]


class Apply(NamedTuple):
    function: str
    arguments: tuple[Node, ...]


class Conditional(NamedTuple):
    test: Node
    then: Node
    otherwise: Node


class Write(NamedTuple):
    value: Node


class Block(NamedTuple):
    statements: tuple[Node, ...]


class Loop(NamedTuple):
    variable: str
    body: Node


class Generation(NamedTuple):
    body: Node


Node = Constant | Name | Apply | Conditional | Write | Block | Loop | Generation


def parse(source: str) -> Block:
    """Parse a template into a syntax tree, raising ``TemplateError`` on invalid syntax."""
    return _parse_block(deque(_tokenize_template(source)))[0]


class _TagParser:
    """Recursive descent parser that consumes the tokens of a single tag from left to right."""

    def __init__(self, source: str):
        self.source = source
        self.writes = source.startswith("{{")
        self._tokens = deque(
            _TOKEN_PATTERN.findall(source[2:-2].removeprefix("-").removesuffix("-"))
        )

    def take(self, *expected: str) -> str | None:
        return (
            self._tokens.popleft()
            if self._tokens and self._tokens[0] in expected
            else None
        )

    def need(self, *expected: str) -> str:
        if not (token := self.take(*expected)):
            raise TemplateError(f"expected {' or '.join(expected)} in {self.source}")
        return token

    def word(self) -> str:
        if not self._tokens or not self._tokens[0].isidentifier():
            raise TemplateError(f"expected a name or a value in {self.source}")
        return self._tokens.popleft()

    def finish(self) -> None:
        if self._tokens:
            raise TemplateError(f"unexpected {self._tokens[0]} in {self.source}")

    def last_value(self) -> Node:
        value = self._value()
        self.finish()
        return value

    def _value(self) -> Node:
        then = self._either()
        if not self.take("if"):
            return then
        return Conditional(
            self._either(), then, self._value() if self.take("else") else Constant("")
        )

    def _either(self) -> Node:
        left = self._both()
        return (
            Conditional(left, Constant(True), Apply("truth", (self._either(),)))
            if self.take("or")
            else left
        )

    def _both(self) -> Node:
        left = self._negated()
        return (
            Conditional(left, Apply("truth", (self._both(),)), Constant(False))
            if self.take("and")
            else left
        )

    def _negated(self) -> Node:
        return (
            Apply("not", (self._negated(),)) if self.take("not") else self._operation(0)
        )

    def _operation(self, precedence: int) -> Node:
        if precedence == len(_OPERATOR_PRECEDENCE):
            return self._filtered()
        value = self._operation(precedence + 1)
        while operator := self.take(*_OPERATOR_PRECEDENCE[precedence]):
            if operator == "not":
                self.need("in")
                value = Apply(
                    "not", (Apply("in", (value, self._operation(precedence + 1))),)
                )
            else:
                value = Apply(operator, (value, self._operation(precedence + 1)))
        return value

    def _filtered(self) -> Node:
        value = self._atom()
        while self.take("|"):
            value = Apply(f"|{self.word()}", (value,))
        return value

    def _atom(self) -> Node:
        if self.take("("):
            value = self._value()
            self.need(")")
            return value
        if self.take("["):
            items = [self._value()]
            while self.need(",", "]") == ",":
                items.append(self._value())
            return Apply("list", tuple(items))
        if bool_literal := self.take("true", "false"):
            return Constant(bool_literal == "true")
        if self._tokens and self._tokens[0].isdecimal():
            return Constant(int(self._tokens.popleft()))
        if self._tokens and self._tokens[0][0] in "'\"":
            raw_string = self._tokens.popleft()[1:-1]
            return Constant(
                re.sub(
                    r"\\(.)",
                    lambda match: _STRING_ESCAPES.get(match[1], match[1]),
                    raw_string,
                )
            )
        path = [self.word()]
        while accessor := self.take(".", "["):
            path.append(self.word() if accessor == "." else self._key())
        return Name(tuple(path))

    def _key(self) -> str:
        if not isinstance(key := self._atom(), Constant):
            raise TemplateError(f"a key must be written out in {self.source}")
        self.need("]")
        return str(key.value)


def _tokenize_template(source: str) -> Iterator[str | _TagParser]:
    """Yield a template's literal text and tags in order, dropping comments and applying whitespace control."""
    segments = ["", *_TAG_PATTERN.split(source), ""]
    for previous_tag, text, next_tag in zip(
        segments[::2], segments[1::2], segments[2::2]
    ):
        if unclosed := re.search(r"\{[{%#].{0,30}", text):
            raise TemplateError(f"{unclosed[0]} is not closed")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield text.rstrip() if next_tag[2:3] == "-" else text
        if next_tag and not next_tag.startswith("{#"):
            yield _TagParser(next_tag)


def _parse_block(
    segments: deque[str | _TagParser], *end_tags: str
) -> tuple[Block, Node | None]:
    """Parse up to the first of ``end_tags``, returning the block and any ``elif`` or ``else`` branch that follows."""
    statements = []
    while segments:
        segment = segments.popleft()
        if isinstance(segment, str) or segment.writes:
            statements.append(
                Write(
                    Constant(segment)
                    if isinstance(segment, str)
                    else segment.last_value()
                )
            )
            continue
        match segment.need("if", "for", "generation", *end_tags):
            case "if":
                statements.append(_parse_conditional(segment, segments))
            case "for":
                loop_var = segment.word()
                segment.need("in")
                segment.need("messages")
                segment.finish()
                statements.append(Loop(loop_var, _parse_block(segments, "endfor")[0]))
            case "generation":
                segment.finish()
                statements.append(
                    Generation(_parse_block(segments, "endgeneration")[0])
                )
            case "elif":
                return Block(tuple(statements)), _parse_conditional(segment, segments)
            case end_tag:
                segment.finish()
                return Block(tuple(statements)), (
                    _parse_block(segments, "endif")[0] if end_tag == "else" else None
                )
    if end_tags:
        raise TemplateError(f"{end_tags[-1]} is missing")
    return Block(tuple(statements)), None


def _parse_conditional(
    opening_tag: _TagParser, segments: deque[str | _TagParser]
) -> Conditional:
    test = opening_tag.last_value()
    then, otherwise = _parse_block(segments, "elif", "else", "endif")
    return Conditional(test, then, otherwise or Block(()))
