"""Extract assignments of literal values from source code and configuration files.

A single lenient lexer handles syntax common to most languages and formats: `name = value`, `name: value`,
`"name" => value`, `call("name", value)`, `<name>value</name>`, type annotations, concatenation,
`${name}` references, and multiline values in triple quotes, backticks or YAML block scalars.
Constant propagation traces each value back to its source literals.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_TOKEN_PATTERN = re.compile(
    r"""<(?P<tag>[A-Za-z_][\w.-]*+)>(?P<element>[^<>\n]++)</(?P=tag)>
      | (?:[bfruBFRU]{1,2})?(?<!\\)(?P<string>"(?:[^"\\\n]++|\\.)*+"|(?<!\w\w\w)'(?:[^'\\\n]++|\\.)*+'|`[^`\n]*+`)
      | (?P<comparison>[=!<>]==?)
      | (?P<assign>:=|=>|[=:])
      | (?P<word>(?:\$\{\w+\}|[^\s"'`=:,;()\[\]{}<>])++(?:=++(?!\S))?+)
      | (?P<other>[^\s\]]|\n)""",
    re.VERBOSE,
)
_MULTILINE_VALUE_PATTERN = re.compile(
    r"""[ ]*+[bfruBFRU]{0,2}(?P<fence>"{3}|'{3}|`(?=[^`\n]*+\n))\s*+(?P<fenced>(?s:.*?))(?P=fence)
      | [ ]++[|>][+-]?[ ]*+\r?\n(?P<indent>[ ]++)(?P<block>[^\r\n]++(?:[\r\n]++(?P=indent)[^\r\n]*+)*+)""",
    re.VERBOSE,
)
_REFERENCE_PATTERN = re.compile(r"\$?\{(\w+)\}|\$(\w+)")
_CONCAT_OPERATORS = ("+", ".", "..", "&", "||")
_ASSIGNMENT_OPERATORS = ("=", ":", "= ", ": ")


class Literal(NamedTuple):
    """The start and end offsets of a literal in the source text."""

    start: int
    end: int


class Value(NamedTuple):
    """An evaluated expression: its literals, the earlier values it references, and its total length."""

    literals: list[Literal]
    references: list["Value"]
    length: int


class Assignment(NamedTuple):
    name: str
    value: Value
    quoted: bool


class _Token(NamedTuple):
    kind: str
    text: str
    start: int


_END_TOKEN = _Token("other", "\n", -1)

# Repeated references can make lengths grow exponentially, so cap them. No check depends on a larger length.
_MAX_VALUE_LENGTH = 1 << 20


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield each assignment of a constant expression in source order. Names resolve to their latest value."""
    tokens = [*_lex(text), *[_END_TOKEN] * 4]
    constants = {}
    for index, target in enumerate(tokens[:-4]):
        value_start = _find_value_start(tokens, index)
        if value_start is None:
            continue
        name, operands = target.text.lstrip("$-"), _parse_operands(tokens, value_start)
        value = _evaluate(operands, constants)
        constants[name] = value
        if value.length:
            yield Assignment(
                name, value, any(operand.kind == "string" for operand in operands)
            )


def _lex(text: str) -> Iterator[_Token]:
    for match in _TOKEN_PATTERN.finditer(text):
        kind = match.lastgroup
        if kind == "element":
            yield _Token("word", match["tag"], match.start("tag"))
            yield _Token("assign", "=", match.end("tag"))
            yield _Token("string", match[kind], match.start(kind))
        elif kind == "string":
            yield _Token(kind, match[kind][1:-1], match.start(kind) + 1)
        elif (
            kind == "word"
            and match[0].endswith("=")
            and not text.endswith(_ASSIGNMENT_OPERATORS, 0, match.start())
        ):
            # A trailing "=" is Base64 padding only in a value. After a name, it is an assignment operator.
            yield _Token(kind, match[0][:-1], match.start())
            yield _Token("assign", "=", match.end() - 1)
        else:
            yield _Token(kind, match[0], match.start())
        ends_with_assign = kind == "assign" or (
            kind == "word" and match[0].endswith("=")
        )
        if ends_with_assign and (value := _match_multiline_value(text, match.end())):
            # A multiline value may be a script with its own assignments, so lexing continues inside it.
            yield from (value, _END_TOKEN)


def _match_multiline_value(text: str, start: int) -> _Token | None:
    match = _MULTILINE_VALUE_PATTERN.match(text, start)
    return match and _Token(
        "string", match[match.lastgroup].rstrip(), match.start(match.lastgroup)
    )


def _find_value_start(tokens: list[_Token], index: int) -> int | None:
    """Return the index of the value's first token, or None if the token at `index` is not an assignment target."""
    previous = tokens[index - 1]
    target = tokens[index]
    operator = tokens[index + 1]
    if target.kind == "string" and (previous.text, operator.text) == ("(", ","):
        return index + 2
    if target.kind not in ("word", "string") or operator.kind != "assign":
        return None
    is_annotated = (
        operator.text == ":"
        and tokens[index + 2].kind == "word"
        and tokens[index + 3].text == "="
    )
    return index + 4 if is_annotated else index + 2


def _parse_operands(tokens: list[_Token], index: int) -> list[_Token]:
    """Collect concatenated strings and words from `index`. Stop at a call or subscript, which is not constant."""
    operands = []
    while tokens[index].kind in ("word", "string") and tokens[index + 1].text not in (
        "(",
        "[",
    ):
        operands.append(tokens[index])
        if tokens[index + 1].text in _CONCAT_OPERATORS:
            index += 3 if tokens[index + 2].text == "\n" else 2
        elif tokens[index].kind == tokens[index + 1].kind == "string":
            index += 1
        else:
            break
    return operands


def _evaluate(operands: list[_Token], constants: dict[str, Value]) -> Value:
    literals, references = [], []
    for operand in operands:
        if operand.kind == "word" and operand.text in constants:
            references.append(constants[operand.text])
            continue
        bounds = [0]
        for match in _REFERENCE_PATTERN.finditer(operand.text):
            name = match[1] or match[2]
            # An undefined `$name` embedded in other text is more likely part of a password than a variable.
            if name in constants or match[1] or match[0] == operand.text:
                bounds += match.span()
                references += [constants[name]] if name in constants else []
        bounds.append(len(operand.text))
        literals += [
            Literal(operand.start + a, operand.start + b)
            for a, b in zip(bounds[::2], bounds[1::2])
            if a < b
        ]
    length = sum(end - start for start, end in literals) + sum(
        value.length for value in references
    )
    return Value(literals, references, min(length, _MAX_VALUE_LENGTH))
