"""Expand the template calls in a page's wikitext, using the templates that Spark has joined to it so far."""

from __future__ import annotations

import re
from collections.abc import Callable, Generator, Mapping
from typing import NamedTuple

DELIMITER = re.compile(r"\{\{\{(?!\{)|\{\{|\[\[|\}\}|\]\]|\|")
PARAMETER, CALL, LINK = "{{{", "{{", "[["
CLOSING_DELIMITERS = {PARAMETER: "}}}", CALL: "}}", LINK: "]]"}
NAMESPACE_PREFIX = r"^(?i:Vorlage|Template):"

# A page over either limit is left unexpanded. A few templates that each double their argument could exhaust memory.
MAX_EXPANSION_CHARS = 1 << 26
MAX_EXPANSION_STEPS = 1 << 22

# Steps are trampolined: each yields its sub-steps and receives their text, so nesting does not grow the call stack.
Step = Generator["Step", str, str]


class ExpansionLimitError(Exception):
    """Raised when a page's expansion exceeds the character or step limit."""


class BracketNode(NamedTuple):
    """Content between matching delimiters, split on pipes. Each part is a list of strings and nested nodes."""

    opener: str
    parts: list[list]


class Expansion:
    """Template expansion of one page. ``wikitext`` holds the result and ``lacking`` the missing template names.

    ``templates`` maps a name to its body and redirect target; both are None if the wiki has no such page. ``parse``
    is :func:`nest` or a cached wrapper around it. If a limit is exceeded, the original wikitext is kept and
    ``problem`` holds the reason. Even that result is only final when ``lacking`` is empty, because a missing
    template can make a conditional take the wrong branch.
    """

    def __init__(
        self,
        wikitext: str,
        templates: Mapping[str, tuple],
        parse: Callable[[str], list],
    ):
        self.lacking: set[str] = set()
        self.n_expanded = self.n_unresolved = 0
        self._templates = templates
        self._parse = parse
        self._callers = set()
        try:
            self.wikitext = _run(self._render(nest(wikitext), {}))
            self.problem = None
        except ExpansionLimitError as error:
            self.wikitext, self.problem = wikitext, str(error)
            self.n_expanded = self.n_unresolved = 0

    def _render(self, nodes: list, args: dict[str, str]) -> Step:
        fragments, n_chars = [], 0
        for node in nodes:
            fragments.append(
                node if isinstance(node, str) else (yield self._fill(node, args))
            )
            if (n_chars := n_chars + len(fragments[-1])) > MAX_EXPANSION_CHARS:
                raise ExpansionLimitError("too_much_text")
        return "".join(fragments)

    def _fill(self, node: BracketNode, args: dict[str, str]) -> Step:
        opener, parts = node

        def render_part(index: int) -> Step:
            return self._render(parts[index] if index < len(parts) else [], args)

        if opener == LINK:
            return (
                "[["
                + (
                    yield self._render(
                        [child for part in parts for child in ("|", *part)][1:], args
                    )
                )
                + "]]"
            )
        head = (yield render_part(0)).strip()
        if opener == PARAMETER:
            return args[head] if head in args else (yield render_part(1))
        parser_function, _, operand = (text.strip() for text in head.partition(":"))
        if parser_function == "#if":
            return (yield render_part(1 if operand else 2)).strip()
        if parser_function == "#ifeq":
            return (
                yield render_part(2 if operand == (yield render_part(1)).strip() else 3)
            ).strip()

        # Positional arguments are numbered from 1 and keep their whitespace; named arguments are trimmed.
        positional_args, named_args = {}, {}
        for index in range(1, len(parts)):
            text = yield render_part(index)
            if "=" in parts[index][0]:
                name, _, value = text.partition("=")
                named_args[name.strip()] = value.strip()
            else:
                positional_args[str(len(positional_args) + 1)] = text
        return (yield self._call(head, positional_args | named_args))

    def _call(self, name: str, args: dict[str, str]) -> Step:
        name = re.sub(NAMESPACE_PREFIX, "", name).replace("_", " ").strip()
        name = name[:1].upper() + name[1:]
        if name not in self._templates and not name.startswith("#"):
            self.lacking.add(name)
        body, redirect = self._templates.get(name, (None, None))
        if name in self._callers or body is None:
            self.n_unresolved += 1
            return ""
        self._callers.add(name)
        text = yield (
            self._call(redirect, args)
            if redirect
            else self._render(self._parse(body), args)
        )
        self._callers.remove(name)
        self.n_expanded += not redirect
        return text


def _run(first: Step) -> str:
    stack, text = [first], None
    for _ in range(MAX_EXPANSION_STEPS):
        try:
            stack.append(stack[-1].send(text))
            text = None
        except StopIteration as stop:
            stack.pop()
            text = stop.value
            if not stack:
                return text
    raise ExpansionLimitError("too_many_calls")


def nest(text: str) -> list:
    """Parse text into strings and :class:`BracketNode` objects. Unclosed delimiters are kept as literal text."""
    stack, pos = [BracketNode("", [[]])], 0
    while match := DELIMITER.search(text, pos):
        opener, parts = stack[-1]
        parts[-1].append(text[pos : match.start()])
        pos = match.end()
        if match[0] in CLOSING_DELIMITERS:
            stack.append(BracketNode(match[0], [[]]))
        elif opener and match[0] == "|":
            parts.append([])
        elif opener and text.startswith(CLOSING_DELIMITERS[opener], match.start()):
            pos = match.start() + len(CLOSING_DELIMITERS[opener])
            closed_node = stack.pop()
            stack[-1].parts[-1].append(closed_node)
        else:
            parts[-1].append(match[0])

    nodes = []
    for opener, parts in stack:
        for index, part in enumerate(parts):
            nodes += ["|" if index else opener, *part]
    return [*nodes, text[pos:]]
