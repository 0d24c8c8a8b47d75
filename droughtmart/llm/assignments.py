"""Parse assignments in source and configuration text, and score the literals that flow into sensitive names."""

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import pairwise

_NAME_PATTERN = r"[A-Za-z_][\w.-]*"
# The left-hand side of an assignment: "name =", "name: type =", "name:", "name :=", "name =>", a quoted or
# subscripted name, a command-line option, a declaration without an operator, or an XML element.
_ASSIGNMENT_TARGET = re.compile(
    rf"""(?<![\w.-])(?:
          -{{0,2}}({_NAME_PATTERN}) ["']?\]?[ \t]* (?::[ \t]*[\w.&\[\]]+[ \t]+(?==))? (?::=|=>|=(?!=)|:(?![:/])) [ \t]*
        | (?:\#define|ENV|ARG)[ \t]+(\w+)[ \t]+(?!=)
    ) | <({_NAME_PATTERN})>(?=[^<\n]*</)""",
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""[rbuf]{0,2} (?: \"{3}(?s:(.*?))\"{3} | '{3}(?s:(.*?))'{3}
                      | "([^"\\\n]*(?:\\.[^"\\\n]*)*)" | '([^'\\\n]*(?:\\.[^'\\\n]*)*)' | `([^`\n]*)` )
      | (?P<bare> (?:\$\{[\w.]+\} | [^\s,;&(){}\[\]<>"'`])+ ) (?P<call>[(\[])?""",
    re.VERBOSE,
)
_CONCATENATION = re.compile(
    r"""[ \t]*(?:\+|\|\||\.\.)\s*|[ \t]+\.[ \t]+|(?<=["'])[ \t]*(?=["'])"""
)
_OPEN_PAREN = re.compile(r"\(\s*")
_INTERPOLATION = re.compile(r"\$?\{([\w.]+)\}|\$(\w+)")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Placeholders are matched by full value, prefix or enclosing brackets. Prefixes are limited to 16 characters.
_PLACEHOLDER = re.compile(
    r"(?is)true|false|null|none|change_?me|redacted|%s|your[_ -].*"
)
_BRACKETS = {">": "<", "]": "[", "}": ("{", "${")}
_PREFIX_LENGTH = 16

# Confidence that a name containing the word holds a secret. "key" and "string" also combine with the previous word.
SENSITIVE_WORDS = {
    **dict.fromkeys(
        (
            "password",
            "passwd",
            "passphrase",
            "pwd",
            "secret",
            "credential",
            "credentials",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "apikey",
            "accesskey",
            "privatekey",
            "secretkey",
            "signingkey",
            "encryptionkey",
        ),
        1.0,
    ),
    **dict.fromkeys(("token", "bearer", "authorization", "connectionstring"), 0.9),
    **dict.fromkeys(("pass", "auth", "dsn"), 0.7),
    **dict.fromkeys(("key", "salt"), 0.5),
}
# A name that ends in one of these describes a secret instead of holding it.
METADATA_WORDS = frozenset(
    "count dir env field file format header hint id label length limit name path prefix prompt size type url".split()
)
# Total entropy, in bits, at which a value's weight stops increasing.
_SATURATION_BITS = 40
# Cap on character counts. At this count one other character saturates the entropy, so the cap never affects a weight.
_SATURATION_COUNT = 2**_SATURATION_BITS


@dataclass
class Value:
    """A summary of a string for scoring. Its size stays bounded even if the string doubles on every line."""

    counts: Counter = field(default_factory=Counter)
    opening: str = ""
    last: str = ""

    @classmethod
    def of(cls, text: str) -> "Value":
        return cls(Counter(text), text[:_PREFIX_LENGTH], text[-1:])

    def extend(self, other: "Value") -> None:
        for character, count in other.counts.items():
            self.counts[character] = min(
                self.counts[character] + count, _SATURATION_COUNT
            )
        self.opening, self.last = (self.opening + other.opening)[
            :_PREFIX_LENGTH
        ], other.last or self.last

    @property
    def is_placeholder(self) -> bool:
        if _PLACEHOLDER.fullmatch(self.opening) or self.opening.startswith(
            _BRACKETS.get(self.last, ())
        ):
            return True
        return self.opening.startswith("$") and bool(
            re.fullmatch(r"\w+", "".join(self.counts - Counter("$")))
        )


@dataclass(eq=False)
class Assignment:
    """A name and the ordered ``parts`` of its value: literal spans and references to earlier assignments."""

    name: str
    quoted: bool = False
    parts: list["tuple[int, int] | Assignment"] = field(default_factory=list)
    value: Value | None = None
    score: float = 0.0

    @property
    def uses(self) -> list["Assignment"]:
        return [part for part in self.parts if isinstance(part, Assignment)]

    @property
    def literals(self) -> list[tuple[int, int]]:
        return [part for part in self.parts if not isinstance(part, Assignment)]

    def add_literal(self, start: int, end: int) -> None:
        if start < end:
            self.parts.append((start, end))

    def add_constant(self, constant: "Assignment") -> None:
        self.parts.append(constant)
        self.quoted |= constant.quoted


def _add_term(
    assignment: Assignment, term: re.Match, constants: dict[str, Assignment]
) -> None:
    operands = term["bare"].split("+") if term["bare"] else ()
    if operands and all(operand in constants for operand in operands):
        for operand in operands:
            assignment.add_constant(constants[operand])
        return
    assignment.quoted |= not term["bare"]
    start, end = term.span(term.lastindex)
    for reference in _INTERPOLATION.finditer(term.string, start, end):
        if constant := constants.get(reference[reference.lastindex]):
            assignment.add_literal(start, reference.start())
            assignment.add_constant(constant)
            start = reference.end()
    assignment.add_literal(start, end)


def parse_assignments(text: str) -> list[Assignment]:
    """Parse assignments in source order. Names resolve to their latest value, and calls contribute no value."""
    assignments, constants, position = [], {}, 0
    while target := _ASSIGNMENT_TARGET.search(text, position):
        assignment = Assignment(target[target.lastindex])
        position = target.end()
        previous_match = _OPEN_PAREN.match(text, position) or target
        while previous_match and (term := _TERM.match(text, previous_match.end())):
            position = term.end()
            if term["call"]:
                break
            _add_term(assignment, term, constants)
            previous_match = _CONCATENATION.match(text, position)
        constants[assignment.name] = assignment
        assignments.append(assignment)
    return assignments


def name_weight(name: str) -> float:
    """Return the confidence, from 0 to 1, that a variable or key with this name holds a secret."""
    words = [word.lower() for word in _NAME_PART.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    compounds = (
        first + second
        for first, second in pairwise(words)
        if second in ("key", "string")
    )
    return max(SENSITIVE_WORDS.get(word, 0.0) for word in (*words, *compounds))


def value_weight(value: Value, quoted: bool) -> float:
    """Score a possible secret from 0 to 1 by its entropy. Placeholders score 0 and prose is down-weighted."""
    if value.is_placeholder:
        return 0.0
    length = value.counts.total()
    characters = "".join(value.counts)
    entropy_bits = sum(
        count * math.log2(length / count) for count in value.counts.values()
    )
    is_prose = not re.search(r"[\d@#$%^*+=/]", characters) and (
        " " in characters or not quoted
    )
    return math.sqrt(min(1.0, entropy_bits / _SATURATION_BITS)) * (
        0.4 if is_prose else 1.0
    )


def _resolve_values(
    text: str, assignments: list[Assignment], weights: list[float]
) -> None:
    """Resolve the values of assignments with a non-zero weight and of their transitive dependencies."""
    required = set()
    for assignment, weight in zip(
        reversed(assignments), reversed(weights), strict=True
    ):
        if weight or assignment in required:
            required.update([assignment, *assignment.uses])
    for assignment in filter(required.__contains__, assignments):
        assignment.value = Value()
        for part in assignment.parts:
            assignment.value.extend(
                part.value
                if isinstance(part, Assignment)
                else Value.of(text[slice(*part)])
            )


def score_literals(text: str) -> list[tuple[int, int, float]]:
    """Return ``(start, end, score)`` for each literal, using the highest score of any assignment it flows into."""
    assignments = parse_assignments(text)
    weights = [name_weight(assignment.name) for assignment in assignments]
    _resolve_values(text, assignments, weights)
    for assignment, weight in zip(
        reversed(assignments), reversed(weights), strict=True
    ):
        if weight:
            assignment.score = max(
                assignment.score,
                weight * value_weight(assignment.value, assignment.quoted),
            )
        for dependency in assignment.uses:
            dependency.score = max(dependency.score, assignment.score)
    return [
        (*span, assignment.score)
        for assignment in assignments
        for span in assignment.literals
    ]
