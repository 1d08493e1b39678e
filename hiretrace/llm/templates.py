"""Chat template compiler: parses source to an AST, folds constants and compiles to closures.

A template is literal text with these tags, and has exactly one top-level loop over the messages::

    {{ expression }}
    {% for message in messages %} ... {% endfor %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}
    {# a comment #}

A minus just inside a tag, as in ``{%- else -%}``, strips the whitespace on that side of the tag.

Expressions use Python syntax and support literals, the template's constants, ``+``, ``%``,
comparisons, ``in``, ``and``, ``or``, ``not``, ``a if test else b`` and the ``FUNCTIONS``, called as
``trim(text)``, ``text.trim()`` or ``text | trim``. Inside the loop they can also use the names in
``VARIABLES``. Anything else is rejected, and template source is never executed, so an untrusted
template cannot access files or objects and always terminates.

Message values are escaped on output, so they can neither contain a control string nor form one
with adjacent text.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

FUNCTIONS = {
    "upper": str.upper,
    "lower": str.lower,
    "title": str.title,
    "capitalize": str.capitalize,
    "trim": str.strip,
    "strip": str.strip,
}

VARIABLES = {
    "message.role": lambda turn: turn.role,
    "message.content": lambda turn: turn.content,
    "loop.index": lambda turn: turn.number + 1,
    "loop.index0": lambda turn: turn.number,
    "loop.length": lambda turn: turn.turns,
    "loop.first": lambda turn: turn.number == 0,
    "loop.last": lambda turn: turn.number == turn.turns - 1,
}

_OPERATORS = {
    ast.Add: operator.add,
    # Integers only: string formatting with % would let a template allocate unbounded memory.
    ast.Mod: lambda a, b: operator.index(a) % b,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b,
    ast.Not: operator.not_,
    ast.And: lambda *values: next((value for value in values if not value), values[-1]),
    ast.Or: lambda *values: next((value for value in values if value), values[-1]),
}

_BOOLEAN_LITERALS = {"true": True, "false": False}

_STRING = r""" '(?:[^'\\]|\\.)*+' | "(?:[^"\\]|\\.)*+" """
_TAG_START = re.compile(r"\{([{%#])(-?)")
# Matches a tag's body and closing delimiter, ignoring delimiters inside string literals.
_TAG_REST = {
    kind: re.compile(rf"((?>{atom})*?) (?:-{end}\s*|{end})", re.DOTALL | re.VERBOSE)
    for kind, atom, end in (
        ("{", f"{_STRING}|.", r"\}\}"),
        ("%", f"{_STRING}|.", r"%\}"),
        ("#", ".", r"\#\}"),
    )
}
_STRING_OR_FILTER = re.compile(rf"{_STRING} | \|\s*(\w+)", re.DOTALL | re.VERBOSE)
# An escape sequence that unescapes to the empty string.
_BOUNDARY_ESCAPE = "\\~"
_ESCAPE_SEQUENCE = re.compile(r"\\(?:~|(.))", re.DOTALL)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses unsupported syntax."""


class Turn(NamedTuple):
    """A message with its zero-based index and the number of turns in its conversation."""

    role: str
    content: str
    number: int
    turns: int


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the code point ranges produced by generation blocks."""

    pieces: list[str] = field(default_factory=list)
    generated: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0

    def write(self, text: str) -> None:
        """Append text to the buffer."""
        self.pieces.append(text)
        self.length += len(text)


@dataclass(frozen=True)
class Constant:
    """A value that is known at compile time."""

    value: object


@dataclass(frozen=True)
class Variable:
    """A reference to a name in ``VARIABLES``."""

    name: str


@dataclass(frozen=True)
class Call:
    """An operator or a function applied to expressions."""

    function: Callable
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Branch:
    """An ``if`` block. An ``elif`` is represented as a nested branch in ``otherwise``."""

    test: Expression
    then: tuple[Node, ...]
    otherwise: tuple[Node, ...]


@dataclass(frozen=True)
class Loop:
    """The loop over the messages."""

    body: tuple[Node, ...]


@dataclass(frozen=True)
class Generation:
    """Output that the model is trained to generate."""

    body: tuple[Node, ...]


# An expression used as a template node writes its value to the output.
Expression = Constant | Variable | Call
Node = Expression | Branch | Loop | Generation
Renderer = Callable[[Turn, RenderBuffer], None]


def compile_template(
    source: str,
    control_strings: Sequence[str],
    constants: Mapping[str, object] | None = None,
) -> Renderer:
    """Compile a template into a function that renders one turn.

    Content before the loop is rendered with the first turn, and content after it with the last.
    """
    tree = fold_constants(parse(source, constants or {}))
    loop_indices = [i for i, node in enumerate(tree) if isinstance(node, Loop)]
    if len(loop_indices) != 1:
        raise TemplateError(
            "a template needs exactly one loop over the messages at its top level"
        )
    (index,) = loop_indices
    header = Branch(Variable("loop.first"), tree[:index], ())
    footer = Branch(Variable("loop.last"), tree[index + 1 :], ())
    return _compile_nodes(
        fold_constants((header, *tree[index].body, footer)),
        make_escaper(control_strings),
    )


def make_escaper(control_strings: Sequence[str]) -> Callable[[str], str]:
    """Return a function that escapes backslashes and control strings.

    Backslashes are doubled, and one is inserted after the first character of each control string.
    A boundary escape is added to either end that could form a control string with adjacent text.
    """
    if any(
        len(control) < 2 or set(control) & set(_BOUNDARY_ESCAPE)
        for control in control_strings
    ):
        raise TemplateError(
            "a control string has two or more characters, and no backslash or ~"
        )
    starts = (
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in control_strings
    )
    pattern = re.compile("|".join([r"\\", *starts]))
    splits = [(s[:i], s[i:]) for s in control_strings for i in range(1, len(s))]
    prefixes = tuple(head for head, _ in splits)
    suffixes = tuple(tail for _, tail in splits)
    infixes = {suffix[:end] for suffix in suffixes for end in range(1, len(suffix))}

    def escape(text: str) -> str:
        leading = _BOUNDARY_ESCAPE * (text.startswith(suffixes) or text in infixes)
        return (
            leading
            + pattern.sub(r"\g<0>\\", text)
            + _BOUNDARY_ESCAPE * text.endswith(prefixes)
        )

    return escape


def unescape(text: str) -> str:
    """Reverse the escaping applied by any function from :func:`make_escaper`."""
    return _ESCAPE_SEQUENCE.sub(r"\1", text)


def parse(source: str, constants: Mapping[str, object]) -> tuple[Node, ...]:
    """Parse a template into a syntax tree."""
    tags, constants = _tags(source), {**_BOOLEAN_LITERALS, **constants}

    def parse_block(in_loop: bool, *end_tags: str) -> tuple[tuple[Node, ...], str, str]:
        nodes = []
        for keyword, content in tags:
            if keyword in end_tags:
                return tuple(nodes), keyword, content
            nodes.append(parse_statement(keyword, content, in_loop))
        raise TemplateError(f"the template ends before its {end_tags[-1]}")

    def parse_statement(keyword: str, content: str, in_loop: bool) -> Node:
        match keyword, content.split():
            case "<text>", _:
                return Constant(content)
            case "<value>", _:
                return _parse_expression(content, constants, in_loop)
            case "for", ["message", "in", "messages"] if not in_loop:
                return Loop(parse_block(True, "endfor")[0])
            case "generation", []:
                return Generation(parse_block(in_loop, "endgeneration")[0])
            case "if", _:
                then, end_tag, test = parse_block(in_loop, "elif", "else", "endif")
                otherwise = (
                    parse_block(in_loop, "endif")[0] if end_tag == "else" else ()
                )
                if end_tag == "elif":
                    otherwise = (parse_statement("if", test, in_loop),)
                return Branch(
                    _parse_expression(content, constants, in_loop), then, otherwise
                )
        raise TemplateError(f"unexpected {keyword} {content}".strip())

    return parse_block(False, "<end>")[0]


def fold_constants(nodes: Sequence[Node]) -> tuple[Node, ...]:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literals."""
    folded: list[Node] = []
    for node in (simplified for node in nodes for simplified in _simplify_node(node)):
        if isinstance(node, Constant):
            prefix = (
                folded.pop().value
                if folded and isinstance(folded[-1], Constant)
                else ""
            )
            node = Constant(f"{prefix}{node.value}")
        folded.append(node)
    return tuple(node for node in folded if node != Constant(""))


def _tags(source: str) -> Iterator[tuple[str, str]]:
    """Tokenize a template into ``(keyword, content)`` pairs.

    Literal text, output expressions and end of input use ``<text>``, ``<value>`` and ``<end>``.
    """
    pos = 0
    while start := _TAG_START.search(source, pos):
        text, (kind, trim_marker) = source[pos : start.start()], start.groups()
        yield "<text>", text.rstrip() if trim_marker else text
        if not (body_match := _TAG_REST[kind].match(source, start.end())):
            raise TemplateError(f"the tag at character {start.start()} is not closed")
        if kind == "{":
            yield "<value>", body_match[1]
        elif kind == "%":
            yield re.fullmatch(r"\s*(\w*)(.*)", body_match[1], re.DOTALL).groups()
        pos = body_match.end()
    yield "<text>", source[pos:]
    yield "<end>", ""


def _to_python_syntax(expression: str) -> str:
    """Rewrite filters as method calls (same precedence) and escape newlines in string literals."""

    def rewrite(match: re.Match) -> str:
        return (
            f".{match[1]}()"
            if match[1]
            else match[0].replace("\n", r"\n").replace("\r", r"\r")
        )

    return f"({_STRING_OR_FILTER.sub(rewrite, expression)})"


def _if_else(test: object, then: object, otherwise: object) -> object:
    return then if test else otherwise


def _parse_expression(
    source: str, constants: Mapping[str, object], in_loop: bool
) -> Expression:
    def make_call(function: Callable, *arguments: ast.expr) -> Call:
        return Call(function, tuple(map(convert, arguments)))

    def convert(node: ast.expr) -> Expression:
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name(name) if name in constants:
                return Constant(constants[name])
            case ast.Attribute(ast.Name(namespace), name) | ast.Subscript(
                ast.Name(namespace), ast.Constant(name)
            ) if (in_loop and f"{namespace}.{name}" in VARIABLES):
                return Variable(f"{namespace}.{name}")
            case ast.Tuple(items) | ast.List(items):
                return make_call(lambda *values: values, *items)
            case ast.Call(ast.Name(name), [argument], []) | ast.Call(
                ast.Attribute(argument, name), [], []
            ) if (name in FUNCTIONS):
                return make_call(FUNCTIONS[name], argument)
            case ast.IfExp(test, then, otherwise):
                return make_call(_if_else, test, then, otherwise)
            case ast.BinOp(a, op, b) | ast.Compare(a, [op], [b]) if (
                type(op) in _OPERATORS
            ):
                return make_call(_OPERATORS[type(op)], a, b)
            case ast.UnaryOp(ast.Not(), operand):
                return make_call(_OPERATORS[ast.Not], operand)
            case ast.BoolOp(op, operands):
                return make_call(_OPERATORS[type(op)], *operands)
        raise TemplateError(f"{ast.unparse(node)} is not allowed here")

    try:
        return convert(ast.parse(_to_python_syntax(source), mode="eval").body)
    except (SyntaxError, RecursionError) as error:
        raise TemplateError(f"cannot read the expression {source!r}") from error


def _fold_expression(expression: Expression) -> Expression:
    if not isinstance(expression, Call):
        return expression
    arguments = tuple(map(_fold_expression, expression.arguments))
    if not all(isinstance(argument, Constant) for argument in arguments):
        return Call(expression.function, arguments)
    try:
        return Constant(
            expression.function(*(argument.value for argument in arguments))
        )
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"a constant expression fails: {error}") from error


def _flatten_addition(expression: Expression) -> list[Expression]:
    if isinstance(expression, Call) and expression.function is operator.add:
        return [
            part
            for argument in expression.arguments
            for part in _flatten_addition(argument)
        ]
    return [expression]


def _is_text(expression: Expression) -> bool:
    """Check for a string literal, or a concatenation, conditional or filter built from one."""
    match expression:
        case Call(function, (_, *branches)) if function is _if_else:
            return any(map(_is_text, branches))
        case Call(function, arguments) if function in (
            operator.add,
            *FUNCTIONS.values(),
        ):
            return any(map(_is_text, arguments))
    return isinstance(expression, Constant) and isinstance(expression.value, str)


def _simplify_node(node: Node) -> Sequence[Node]:
    match node:
        case Call(function, (test, then, otherwise)) if function is _if_else:
            return _simplify_node(Branch(test, (then,), (otherwise,)))
        case Loop(body) | Generation(body):
            return [type(node)(fold_constants(body))]
        case Branch(test, then, otherwise):
            test = _fold_expression(test)
            then = fold_constants(then)
            otherwise = fold_constants(otherwise)
            if isinstance(test, Constant):
                return then if test.value else otherwise
            return [Branch(test, then, otherwise)] if then or otherwise else []
    # Emit concatenated parts separately so that control strings in literals are not escaped.
    expression = _fold_expression(node)
    parts = _flatten_addition(expression)
    return (
        fold_constants(parts)
        if len(parts) > 1 and any(map(_is_text, parts))
        else [expression]
    )


def _compile_expression(expression: Expression) -> Callable[[Turn], object]:
    match expression:
        case Constant(value):
            return lambda turn: value
        case Variable(name):
            return VARIABLES[name]
    function = expression.function
    arguments = [_compile_expression(a) for a in expression.arguments]
    if function is _if_else:
        test, then, otherwise = arguments
        return lambda turn: then(turn) if test(turn) else otherwise(turn)
    if function is _OPERATORS[ast.And]:
        return reduce(
            lambda left, right: lambda turn: left(turn) and right(turn), arguments
        )
    if function is _OPERATORS[ast.Or]:
        return reduce(
            lambda left, right: lambda turn: left(turn) or right(turn), arguments
        )
    return lambda turn: function(*[argument(turn) for argument in arguments])


def _compile_segments(
    expression: Expression,
) -> Callable[[Turn], list[tuple[str, bool]]]:
    """Compile an expression into a function that returns ``(text, is_literal)`` segments."""
    if not _is_text(expression):
        evaluate = _compile_expression(expression)
        return lambda turn: [(str(evaluate(turn)), False)]
    if isinstance(expression, Constant):
        return lambda turn: [(expression.value, True)]
    function = expression.function
    parts = [_compile_segments(a) for a in expression.arguments]
    if function is operator.add:
        return lambda turn: parts[0](turn) + parts[1](turn)
    if function is _if_else:
        condition = _compile_expression(expression.arguments[0])
        return lambda turn: parts[1 if condition(turn) else 2](turn)

    def apply_filter(turn: Turn) -> list[tuple[str, bool]]:
        texts, flags = zip(*parts[0](turn))
        # Append a sentinel letter to each prefix to find the segment's end offset after filtering.
        ends = [len(function(prefix + "x")) - 1 for prefix in accumulate(texts)]
        filtered = function("".join(texts))
        return [
            (filtered[start:end], flag)
            for start, end, flag in zip([0, *ends], ends, flags)
        ]

    return apply_filter


def _compile_nodes(
    nodes: Sequence[Node], escape: Callable[[str], str], in_generation: bool = False
) -> Renderer:
    renderers = [_compile_node(node, escape, in_generation) for node in nodes]

    def render(turn: Turn, out: RenderBuffer) -> None:
        for renderer in renderers:
            renderer(turn, out)

    return render


def _compile_node(
    node: Node, escape: Callable[[str], str], in_generation: bool
) -> Renderer:
    match node:
        case Constant(text):
            return lambda turn, out: out.write(text)
        case Variable() | Call():
            segments = _compile_segments(node)
            return lambda turn, out: out.write(
                "".join(
                    [
                        text if is_literal else escape(text)
                        for text, is_literal in segments(turn)
                    ]
                )
            )
        case Branch(test, then, otherwise):
            condition = _compile_expression(test)
            then_fn = _compile_nodes(then, escape, in_generation)
            else_fn = _compile_nodes(otherwise, escape, in_generation)
            return lambda turn, out: (then_fn if condition(turn) else else_fn)(
                turn, out
            )
        case Generation(body) if not in_generation:
            render_body = _compile_nodes(body, escape, True)

            def render_generation(turn: Turn, out: RenderBuffer) -> None:
                start = out.length
                render_body(turn, out)
                out.generated.append((start, out.length))

            return render_generation
    raise TemplateError(
        "the loop cannot stand in another block, nor a generation in another"
    )
