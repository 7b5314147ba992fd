"""A small sandboxed template language, compiled to Python closures.

``{{ expression }}`` prints, ``{% for x in y %}``, ``{% if %}``, ``{% elif %}``
and ``{% else %}`` control, and ``{% generation %}`` marks text a model should
learn to write.  Expressions know text literals, names, fields of messages,
``==``, ``!=``, ``and``, ``or``, ``not``, ``+`` and filters given at compile
time; nothing else can be reached.  Constant parts are folded once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
LEXEME = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|([A-Za-z_]\w*)|(==|!=|[.+|()]))")
Piece = tuple[str, bool]  # text, and whether it lies inside a generation block
Filters = dict[str, Callable[[str], str]]


class TemplateError(ValueError):
    """The template isn't well formed."""


@dataclass(frozen=True)
class Constant:
    value: object


class Expression:
    """A recursive-descent parser; each rule returns a Constant or a closure over the variables."""

    def __init__(self, source: str, filters: Filters):
        self.parts, self.at, self.filters = [], 0, filters
        source, place = source.strip(), 0
        while place < len(source):
            found = LEXEME.match(source, place)
            if not found:
                raise TemplateError(f"can't read {source[place:]!r}")
            self.parts.append(found[1] or found[2] or found[3])
            place = found.end()

    def _next(self, *expected: str) -> bool:
        if self.at < len(self.parts) and self.parts[self.at] in expected:
            self.at += 1
            return True
        return False

    def parse(self):
        tree = self._either()
        if self.at != len(self.parts):
            raise TemplateError(f"unexpected {self.parts[self.at]!r}")
        return tree

    def _either(self):
        left = self._both()
        while self._next("or"):
            left = combined(lambda a, b: a or b, left, self._both())
        return left

    def _both(self):
        left = self._negated()
        while self._next("and"):
            left = combined(lambda a, b: a and b, left, self._negated())
        return left

    def _negated(self):
        if self._next("not"):
            return combined(lambda a: not a, self._negated())
        left = self._sum()
        if self._next("=="):
            return combined(lambda a, b: a == b, left, self._sum())
        if self._next("!="):
            return combined(lambda a, b: a != b, left, self._sum())
        return left

    def _sum(self):
        left = self._filtered()
        while self._next("+"):
            left = combined(lambda a, b: a + b, left, self._filtered())
        return left

    def _filtered(self):
        value = self._value()
        while self._next("|"):
            name = self._name()
            if name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            value = combined(self.filters[name], value)
        return value

    def _name(self) -> str:
        if self.at == len(self.parts) or not self.parts[self.at].isidentifier():
            raise TemplateError("a name is missing")
        self.at += 1
        return self.parts[self.at - 1]

    def _value(self):
        if self._next("("):
            inner = self._either()
            if not self._next(")"):
                raise TemplateError("')' is missing")
            return inner
        if self.at < len(self.parts) and self.parts[self.at][0] in "'\"":
            self.at += 1
            return Constant(self.parts[self.at - 1][1:-1])
        name = self._name()
        value = lambda variables: variables[name]
        while self._next("."):
            value = combined(lambda message, field=self._name(): message[field], value)
        return value


def combined(operation: Callable, *parts):
    """``operation`` over ``parts``: computed now if all are constant, else a closure."""
    if all(isinstance(part, Constant) for part in parts):
        return Constant(operation(*(part.value for part in parts)))
    calls = [(lambda variables, part=part: part.value) if isinstance(part, Constant) else part for part in parts]
    return lambda variables: operation(*(call(variables) for call in calls))


class Template:
    """A compiled template; :meth:`render` yields its output piece by piece."""

    def __init__(self, source: str, filters: Filters | None = None):
        self.filters, self.tokens, place = filters or {}, [], 0
        for found in TAG.finditer(source):
            self.tokens.append(("text", source[place : found.start()]))
            self.tokens.append(("print", found[1]) if found[1] is not None else ("tag", found[2].strip()))
            place = found.end()
        self.tokens.append(("text", source[place:]))
        self.at = 0
        self.body, _ = self._block(marked=False, ends=())

    def render(self, **variables: object) -> Iterator[Piece]:
        """Loops take their items one at a time, so a long conversation needn't be held in memory."""
        return self.body(variables)

    def _block(self, marked: bool, ends: tuple[str, ...]):
        """A closure for everything up to a tag that begins with one of ``ends``, and that tag."""
        steps: list = []
        while self.at < len(self.tokens):
            kind, source = self.tokens[self.at]
            self.at += 1
            if kind == "tag":
                word = source.split(" ", 1)[0]
                if word in ends:
                    return self._sequence(steps), source
                steps.append(self._statement(word, source, marked))
                continue
            value = Constant(source) if kind == "text" else Expression(source, self.filters).parse()
            if isinstance(value, Constant):
                if steps and isinstance(steps[-1], Constant):
                    value = Constant(steps.pop().value[0] + str(value.value))
                if value.value:
                    steps.append(Constant((str(value.value), marked)))
            else:
                steps.append(lambda variables, value=value: iter([(str(value(variables)), marked)]))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return self._sequence(steps), ""

    @staticmethod
    def _sequence(steps: list):
        def run(variables: dict) -> Iterator[Piece]:
            for step in steps:
                if isinstance(step, Constant):
                    yield step.value
                else:
                    yield from step(variables)

        return run

    def _statement(self, word: str, source: str, marked: bool):
        if word == "generation":
            return self._block(True, ("endgeneration",))[0]
        if word == "for":
            found = re.fullmatch(r"for\s+(\w+)\s+in\s+(\w+)", source)
            if not found:
                raise TemplateError(f"can't read {source!r}")
            body, _ = self._block(marked, ("endfor",))
            name, items = found.groups()

            def loop(variables: dict) -> Iterator[Piece]:
                for item in variables[items]:
                    yield from body(variables | {name: item})

            return loop
        if word != "if":
            raise TemplateError(f"unknown tag {source!r}")
        branches, tag = [], source
        while tag.split(" ", 1)[0] in ("if", "elif"):
            test = combined(bool, Expression(tag.split(" ", 1)[1], self.filters).parse())
            body, tag = self._block(marked, ("elif", "else", "endif"))
            branches.append((test, body))
        if tag == "else":
            branches.append((Constant(True), self._block(marked, ("endif",))[0]))

        def choose(variables: dict) -> Iterator[Piece]:
            for test, body in branches:
                if test.value if isinstance(test, Constant) else test(variables):
                    return body(variables)
            return iter(())

        return choose
