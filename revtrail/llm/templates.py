"""A small sandboxed language for chat templates, compiled to Python closures.

Text is rendered verbatim, except for the tags below. A newline directly after a ``{% %}`` tag is stripped.

=======================================================  =========================================================
``{{ expression }}``                                     Writes a value.
``{% if e %}``, ``{% elif e %}``, ``{% else %}``         Conditional, closed by ``{% endif %}``.
``{% for message in messages %}``                        The single top-level loop, closed by ``{% endfor %}``.
``{% generation %}``                                     Marks training targets, closed by ``{% endgeneration %}``.
``{% set name = expression %}``                          Defines a constant for the rest of its block.
=======================================================  =========================================================

Expressions use Python syntax, restricted to literals, names, fields, ``+``, comparisons, ``and``, ``or``, ``not``,
``a if c else b`` and calls to allowlisted functions. The loop exposes ``message.role``, ``message.text``,
``loop.index`` (zero-based), ``loop.first`` and ``loop.last``. Fields resolve to dictionary keys, never attributes, and
nothing is passed to ``eval``. A template therefore cannot access arbitrary Python objects, and its output size is
linear in its input size.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

MAX_CONSTANT_LENGTH = 100_000

FUNCTIONS = {
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
    "trim": str.strip,
    "length": len,
}

_OPERATORS = {
    ast.Add: operator.add,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}
_QUOTED_OR_ANY = r"""(?:"(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'|[^"'])*?"""
_TAG_PATTERN = re.compile(
    r"\{\{(" + _QUOTED_OR_ANY + r")\}\}|\{%\s*(\w+)(" + _QUOTED_OR_ANY + r")%\}\n?"
)
_LOOP_VARIABLES = frozenset({"message", "loop"})

Scope = Mapping[str, object]


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature that the sandbox does not allow."""


@dataclass(frozen=True)
class Constant:
    """A value known at compile time."""

    value: object


@dataclass(frozen=True)
class Variable:
    """A variable reference."""

    name: str


@dataclass(frozen=True)
class Call:
    """An operator, a field lookup or a call to an allowlisted function."""

    function: Callable
    arguments: tuple["Node", ...]


@dataclass(frozen=True)
class Choice:
    """A conditional expression or an if/else statement."""

    condition: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class ShortCircuit:
    """An ``or``/``and`` expression. Evaluates to ``left`` if its truth value equals ``deciding``, else to ``right``."""

    deciding: bool
    left: "Node"
    right: "Node"


@dataclass(frozen=True)
class Write:
    """A statement that appends a value to the output."""

    value: "Node"


@dataclass(frozen=True)
class Assignment:
    """A constant definition, removed during constant folding."""

    name: str
    value: "Node"


@dataclass(frozen=True)
class Block:
    """A sequence of statements."""

    statements: tuple["Node", ...]


@dataclass(frozen=True)
class Generation:
    """A block whose output is marked as a training target."""

    body: "Node"


@dataclass(frozen=True)
class Loop:
    """A loop that renders its body once per message."""

    body: "Node"


Node = (
    Constant
    | Variable
    | Call
    | Choice
    | ShortCircuit
    | Write
    | Assignment
    | Block
    | Generation
    | Loop
)


@dataclass
class RenderBuffer:
    """Accumulated output. ``spans`` holds the code point ranges covered by generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        """The full rendered text."""
        return "".join(self.pieces)


Closure = Callable[[Scope, RenderBuffer], object]


@dataclass(frozen=True)
class Renderer:
    """A compiled template, with closures for the part before the loop, the loop body and the part after it."""

    opening: Closure
    turn: Closure
    closing: Closure

    def render(
        self, messages: Sequence[Scope], start_index: int = 0, total: int | None = None
    ) -> RenderBuffer:
        """Render a conversation of ``total`` messages, or the slice of it that begins at ``start_index``.

        Concatenating the rendered slices gives the same output as rendering the whole conversation.
        """
        total = len(messages) if total is None else total
        output = RenderBuffer()
        if start_index == 0:
            self.opening({}, output)
        for index, message in enumerate(messages, start_index):
            loop = {"index": index, "first": index == 0, "last": index == total - 1}
            self.turn({"message": message, "loop": loop}, output)
        if start_index + len(messages) == total:
            self.closing({}, output)
        return output


def compile_template(
    source: str,
    constants: Scope | None = None,
    functions: Mapping[str, Callable] = FUNCTIONS,
) -> Renderer:
    """Parse a template, apply constant folding with ``constants``, and compile it to closures."""
    statements = fold_constants(parse(source, functions), constants or {}).statements
    loop_indices = [
        index
        for index, statement in enumerate(statements)
        if isinstance(statement, Loop)
    ]
    if len(loop_indices) != 1:
        raise TemplateError(
            "A template needs exactly one loop over the messages, at its top level."
        )
    return Renderer(
        _compile_node(Block(statements[: loop_indices[0]]), frozenset()),
        _compile_node(statements[loop_indices[0]].body, _LOOP_VARIABLES),
        _compile_node(Block(statements[loop_indices[0] + 1 :]), frozenset()),
    )


def parse(source: str, functions: Mapping[str, Callable] = FUNCTIONS) -> Block:
    """Parse a template into a syntax tree."""
    return _Parser(source, functions).block("")[0]


def fold_constants(node: Node, constants: Scope) -> Node:
    """Evaluate constant expressions, eliminate dead branches, and merge adjacent constant text."""
    match node:
        case Variable(name) if name in constants:
            return Constant(constants[name])
        case Call(function, arguments):
            arguments = tuple(
                fold_constants(argument, constants) for argument in arguments
            )
            if all(isinstance(argument, Constant) for argument in arguments):
                return _make_constant(
                    _call_function(function, [argument.value for argument in arguments])
                )
            return Call(function, arguments)
        case Choice(condition, then, otherwise):
            condition = fold_constants(condition, constants)
            if isinstance(condition, Constant):
                return fold_constants(then if condition.value else otherwise, constants)
            return Choice(
                condition,
                fold_constants(then, constants),
                fold_constants(otherwise, constants),
            )
        case ShortCircuit(is_or, left, right):
            left = fold_constants(left, constants)
            if isinstance(left, Constant):
                return (
                    left
                    if bool(left.value) == is_or
                    else fold_constants(right, constants)
                )
            return ShortCircuit(is_or, left, fold_constants(right, constants))
        case Write(child) | Generation(child):
            return type(node)(fold_constants(child, constants))
        case Loop(body):
            return Loop(
                fold_constants(
                    body,
                    {
                        name: value
                        for name, value in constants.items()
                        if name not in _LOOP_VARIABLES
                    },
                )
            )
        case Block(statements):
            return _constant_fold_block(statements, dict(constants))
    return node


def _constant_fold_block(
    statements: Sequence[Node], constants: dict[str, object]
) -> Block:
    folded: list[Node] = []
    for statement in statements:
        if isinstance(statement, Assignment):
            value = fold_constants(statement.value, constants)
            if not isinstance(value, Constant):
                raise TemplateError(f"The value of {statement.name} is not constant.")
            constants[statement.name] = value.value
            continue
        statement = fold_constants(statement, constants)
        for child in (
            statement.statements if isinstance(statement, Block) else [statement]
        ):
            match folded[-1:], child:
                case [Write(Constant(previous))], Write(Constant(current)):
                    folded[-1] = Write(_make_constant(f"{previous}{current}"))
                case _:
                    folded.append(child)
    return Block(tuple(folded))


def _make_constant(value: object) -> Constant:
    if len(str(value)) > MAX_CONSTANT_LENGTH:
        raise TemplateError(
            f"A constant is longer than {MAX_CONSTANT_LENGTH} characters."
        )
    return Constant(value)


def _call_function(function: Callable, arguments: Sequence[object]) -> object:
    try:
        return function(*arguments)
    except (LookupError, TypeError) as error:
        raise TemplateError(f"An expression cannot be worked out: {error!r}") from error


def _compile_node(node: Node, variables: frozenset[str]) -> Closure:
    """Compile a node to a closure that evaluates the expression or executes the statement."""
    match node:
        case Constant(value):
            return lambda scope, output: value
        case Variable(name) if name in variables:
            return lambda scope, output: scope[name]
        case Variable(name):
            raise TemplateError(f"Unknown name: {name}")
        case Call(function, arguments):
            operands = [_compile_node(argument, variables) for argument in arguments]
            return lambda scope, output: _call_function(
                function, [operand(scope, output) for operand in operands]
            )
        case Choice(condition, then, otherwise):
            test_fn, then_fn, else_fn = (
                _compile_node(child, variables)
                for child in (condition, then, otherwise)
            )
            return lambda scope, output: (
                then_fn if test_fn(scope, output) else else_fn
            )(scope, output)
        case ShortCircuit(is_or, left, right):
            return _compile_short_circuit(
                is_or, _compile_node(left, variables), _compile_node(right, variables)
            )
        case Block(statements):
            steps = [_compile_node(statement, variables) for statement in statements]
            return lambda scope, output: [step(scope, output) for step in steps]
        case Write(value):
            return _compile_output(_compile_node(value, variables))
        case Generation(body):
            return _compile_marked_block(_compile_node(body, variables))
    raise TemplateError("The loop over the messages must be at the top level.")


def _compile_short_circuit(is_or: bool, left: Closure, right: Closure) -> Closure:
    def evaluate(scope: Scope, output: RenderBuffer) -> object:
        value = left(scope, output)
        return value if bool(value) == is_or else right(scope, output)

    return evaluate


def _compile_output(value_fn: Closure) -> Closure:
    def write(scope: Scope, output: RenderBuffer) -> None:
        text = str(value_fn(scope, output))
        output.pieces.append(text)
        output.length += len(text)

    return write


def _compile_marked_block(body: Closure) -> Closure:
    def record_span(scope: Scope, output: RenderBuffer) -> None:
        start = output.length
        num_prior_spans = len(output.spans)
        body(scope, output)
        output.spans[num_prior_spans:] = [(start, output.length)]

    return record_span


class _Parser:
    """A recursive descent parser for tags. Expressions are parsed with ``ast`` and limited to supported node types."""

    def __init__(self, source: str, functions: Mapping[str, Callable]):
        self._functions = functions
        self._tokens = self._scan(source)

    def block(self, *end_keywords: str) -> tuple[Block, str, str]:
        """Parse up to one of ``end_keywords`` and return the block, the matched keyword and its argument.

        The empty keyword denotes the end of input.
        """
        statements = []
        while True:
            match next(self._tokens, ("", "")):
                case Write() as statement:
                    statements.append(statement)
                case keyword, argument if keyword in end_keywords:
                    return Block(tuple(statements)), keyword, argument
                case keyword, argument:
                    statements.append(self._statement(keyword, argument))

    def _scan(self, source: str) -> Iterator[Write | tuple[str, str]]:
        parts = [*_TAG_PATTERN.split(source), None, None, None]
        for text, expression, keyword, argument in zip(
            parts[::4], parts[1::4], parts[2::4], parts[3::4]
        ):
            if "{{" in text or "{%" in text:
                raise TemplateError(f"A tag is not closed: {text!r}")
            if text:
                yield Write(Constant(text))
            if expression is not None:
                yield Write(self._expression(expression))
            if keyword:
                yield keyword, argument.strip()

    def _statement(self, keyword: str, argument: str) -> Node:
        if keyword == "if":
            then, end_tag, condition = self.block("elif", "else", "endif")
            if end_tag == "elif":
                return Choice(
                    self._expression(argument), then, self._statement("if", condition)
                )
            return Choice(
                self._expression(argument),
                then,
                self.block("endif")[0] if end_tag == "else" else Block(()),
            )
        if keyword == "for" and argument.split() == ["message", "in", "messages"]:
            return Loop(self.block("endfor")[0])
        if keyword == "generation" and not argument:
            return Generation(self.block("endgeneration")[0])
        if keyword == "set" and (
            assignment_match := re.fullmatch(r"(\w+)\s*=(.*)", argument, re.DOTALL)
        ):
            return Assignment(
                assignment_match[1], self._expression(assignment_match[2])
            )
        raise TemplateError(
            f"Unexpected tag: {keyword} {argument}"
            if keyword
            else "A block is not closed."
        )

    def _expression(self, source: str) -> Node:
        try:
            return self._convert(ast.parse(source.strip(), mode="eval").body)
        except (SyntaxError, ValueError) as error:
            raise TemplateError(
                f"Not allowed in a template: {source.strip()}"
            ) from error

    def _convert(self, node: ast.expr) -> Node:
        def build_call(function: Callable, *arguments: ast.expr) -> Call:
            return Call(function, tuple(map(self._convert, arguments)))

        match node:
            case (
                ast.Constant()
                | ast.List()
                | ast.Tuple()
                | ast.Dict()
                | ast.UnaryOp(ast.USub())
            ):
                return Constant(ast.literal_eval(node))
            case ast.Name(name):
                return Variable(name)
            case ast.Attribute(container, name):
                return build_call(operator.getitem, container, ast.Constant(name))
            case ast.Subscript(container, key):
                return build_call(operator.getitem, container, key)
            case ast.Call(ast.Name(name), arguments, []) if name in self._functions:
                return build_call(self._functions[name], *arguments)
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return build_call(_OPERATORS[type(op)], operand)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return build_call(_OPERATORS[type(op)], left, right)
            case ast.BoolOp(op, operands):
                return reduce(
                    partial(ShortCircuit, isinstance(op, ast.Or)),
                    map(self._convert, operands),
                )
            case ast.IfExp(condition, then, otherwise):
                return Choice(*map(self._convert, (condition, then, otherwise)))
        raise SyntaxError(ast.unparse(node))
