"""Compile a chat template's syntax tree into Python closures that render turns and record generation spans.

Constant folding resolves everything that does not depend on a turn: options, branches on options, and adjacent
literals. It also splits concatenations, so that each write is either a template literal or comes from the data. Data is
always escaped, after any filters and taking the preceding literal text into account, so that a message can neither
contain a control string nor complete one.

A template has exactly one loop, whose body can access only the current turn. Rendering therefore takes linear time, and
any range of turns can be rendered independently of the rest of the conversation.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from plantloss.llm.template_syntax import (
    Apply,
    Block,
    Conditional,
    Constant,
    Generation,
    Loop,
    Name,
    Node,
    TemplateError,
    Write,
    parse,
)


class Turn(NamedTuple):
    role: str
    text: str
    position: int
    conversation_turns: int


# Allowlists of the turn fields a template can read and the operators and filters it can apply.
_FIELD_GETTERS: dict[tuple[str, ...], Callable[[Turn], object]] = {
    ("message", "role"): lambda turn: turn.role,
    ("message", "text"): lambda turn: turn.text,
    ("message", "content"): lambda turn: turn.text,
    ("loop", "index0"): lambda turn: turn.position,
    ("loop", "index"): lambda turn: turn.position + 1,
    ("loop", "length"): lambda turn: turn.conversation_turns,
    ("loop", "first"): lambda turn: turn.position == 0,
    ("loop", "last"): lambda turn: turn.position == turn.conversation_turns - 1,
}
_FUNCTIONS: dict[str, Callable[..., object]] = {
    "truth": operator.truth,
    "not": operator.not_,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: f"{left}{right}",
    "%": lambda number, divisor: (
        operator.index(number) % divisor if divisor != 0 else operator.index(number)
    ),
    "list": lambda *items: items,
    "|trim": str.strip,
    "|lower": str.lower,
    "|upper": str.upper,
    "|capitalize": str.capitalize,
    "|length": len,
}
_DUMMY_TURN = Turn("", "", 0, 1)

# Escapes text from the data, given the preceding template literal and whether unknown text may come before that.
Escape = Callable[[str, str, bool], str]


class RenderBuffer:
    """Accumulates rendered text and its generation ``spans``, as (start, end) offsets in code points.

    Set ``continues`` when the buffer starts mid-conversation. The previous buffer's output is not available, so
    escaping must allow for any preceding text.
    """

    def __init__(self, continues: bool = False) -> None:
        self.pieces: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.size = 0
        self._since_data, self._is_cut = "", continues

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.size += len(text)
        self._since_data += text

    def write_data(self, text: str, escape: Escape) -> None:
        if text:
            self.pieces.append(escaped := escape(text, self._since_data, self._is_cut))
            self.size, self._since_data, self._is_cut = (
                self.size + len(escaped),
                "",
                False,
            )


Renderer = Callable[[Turn, RenderBuffer], None]


def compile_template(
    source: str, options: Mapping[str, str | int | bool], escape: Escape
) -> Renderer:
    """Compile a template into a function that renders one turn to a buffer.

    The template's prefix is rendered before the first turn and its suffix after the last. Unknown names and type
    mismatches are detected at compile time, so rendering cannot fail on any conversation.
    """
    try:
        statements = fold_constants(parse(source), options).statements
        loop_indices = [
            i for i, statement in enumerate(statements) if isinstance(statement, Loop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a template needs exactly one loop over messages, outside any generation"
            )
        (loop_index,) = loop_indices
        prefix = Conditional(
            Name(("loop", "first")), Block(statements[:loop_index]), Block(())
        )
        suffix = Conditional(
            Name(("loop", "last")), Block(statements[loop_index + 1 :]), Block(())
        )
        return _compile_statement(
            Block((prefix, statements[loop_index].body, suffix)), escape
        )
    except RecursionError:
        raise TemplateError("the template is nested too deeply") from None


def fold_constants(
    tree: Node, options: Mapping[str, str | int | bool], loop_var: str | None = None
) -> Block:
    """Fold constant expressions and merge adjacent literals. ``loop_var`` is the loop variable in scope, if any."""
    merged: list[Node] = []
    for statement in _fold_statement(tree, options, loop_var):
        match merged[-1:], statement:
            case _, Write(Constant("")):
                pass
            case [Write(Constant(previous_text))], Write(Constant(text)):
                merged[-1] = Write(Constant(previous_text + text))
            case _:
                merged.append(statement)
    return Block(tuple(merged))


def _fold_statement(
    node: Node, options: Mapping[str, object], loop_var: str | None
) -> Iterator[Node]:
    match node:
        case Block(statements):
            for statement in statements:
                yield from _fold_statement(statement, options, loop_var)
        case Write(value):
            yield from _emit_writes(_fold_expression(value, options, loop_var))
        case Conditional(test, then, otherwise):
            test = _fold_expression(test, options, loop_var)
            branches = [
                fold_constants(branch, options, loop_var)
                for branch in (then, otherwise)
            ]
            yield from (
                branches[not test.value].statements
                if isinstance(test, Constant)
                else [Conditional(test, *branches)]
            )
        case Loop(name, body):
            yield Loop(name, fold_constants(body, options, name))
        case Generation(body):
            yield Generation(fold_constants(body, options, loop_var))


def _emit_writes(value: Node) -> Iterator[Node]:
    """Yield statements that write a folded expression, separating its constant and turn-dependent parts."""
    match value:
        case Constant(constant):
            yield Write(Constant(str(constant)))
        case Apply("~" | "+", operands) if isinstance(
            _evaluate_on_dummy_turn(value), str
        ):
            for operand in operands:
                yield from _emit_writes(operand)
        case Conditional(test, then, otherwise):
            yield Conditional(
                test,
                Block(tuple(_emit_writes(then))),
                Block(tuple(_emit_writes(otherwise))),
            )
        case _:
            yield Write(value)


def _fold_expression(
    node: Node, options: Mapping[str, object], loop_var: str | None
) -> Node:
    match node:
        case Name((option,)) if isinstance(options.get(option), (str, int)):
            return Constant(options[option])
        case Name((root, *attributes)):
            path = ({"loop": "loop", loop_var: "message"}.get(root), *attributes)
            if loop_var is None or path not in _FIELD_GETTERS:
                raise TemplateError(f"{'.'.join(node.path)} is not known here")
            return Name(path)
        case Apply(function, arguments):
            if function not in _FUNCTIONS:
                raise TemplateError(f"there is no filter {function[1:]}")
            node = Apply(
                function,
                tuple(
                    _fold_expression(argument, options, loop_var)
                    for argument in arguments
                ),
            )
            value = _evaluate_on_dummy_turn(node)
            return (
                Constant(value)
                if all(isinstance(argument, Constant) for argument in node.arguments)
                else node
            )
        case Conditional():
            test, then, otherwise = (
                _fold_expression(child, options, loop_var) for child in node
            )
            if type(_evaluate_on_dummy_turn(then)) is not type(
                _evaluate_on_dummy_turn(otherwise)
            ):
                raise TemplateError("the two values of a condition must be of one kind")
            return (
                (then if test.value else otherwise)
                if isinstance(test, Constant)
                else Conditional(test, then, otherwise)
            )
    return node


def _evaluate_on_dummy_turn(value: Node) -> object:
    """Evaluate a folded expression on a dummy turn. Types do not vary by turn, so this type-checks it for all turns."""
    try:
        return _compile_expression(value)(_DUMMY_TURN)
    except TypeError as exc:
        raise TemplateError(str(exc)) from None


def _compile_expression(value: Node) -> Callable[[Turn], object]:
    match value:
        case Constant(constant):
            return lambda turn: constant
        case Name(path):
            return _FIELD_GETTERS[path]
        case Apply(name, arguments):
            function = _FUNCTIONS[name]
            operands = [*map(_compile_expression, arguments)]
            return lambda turn: function(*[operand(turn) for operand in operands])
    test, then, otherwise = map(_compile_expression, value)
    return lambda turn: then(turn) if test(turn) else otherwise(turn)


def _compile_statement(
    statement: Node, escape: Escape, in_generation: bool = False
) -> Renderer:
    match statement:
        case Write(Constant(text)):
            return lambda turn, buffer: buffer.write(text)
        case Write(value):
            evaluate = _compile_expression(value)
            return lambda turn, buffer: buffer.write_data(str(evaluate(turn)), escape)
        case Conditional(test, then, otherwise):
            predicate = _compile_expression(test)
            render_then, render_else = (
                _compile_statement(branch, escape, in_generation)
                for branch in (then, otherwise)
            )
            return lambda turn, buffer: (
                render_then if predicate(turn) else render_else
            )(turn, buffer)
        case Block(statements):
            return _chain_renderers(
                [
                    _compile_statement(child, escape, in_generation)
                    for child in statements
                ]
            )
        case Generation(body) if not in_generation:
            return _with_generation_span(
                _compile_statement(body, escape, in_generation=True)
            )
    raise TemplateError("neither loops nor generations can be nested")


def _chain_renderers(renderers: list[Renderer]) -> Renderer:
    def render(turn: Turn, buffer: RenderBuffer) -> None:
        for renderer in renderers:
            renderer(turn, buffer)

    return renderers[0] if len(renderers) == 1 else render


def _with_generation_span(render_body: Renderer) -> Renderer:
    def render(turn: Turn, buffer: RenderBuffer) -> None:
        start = buffer.size
        render_body(turn, buffer)
        if buffer.size > start:
            buffer.spans.append((start, buffer.size))

    return render
