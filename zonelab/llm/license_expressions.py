"""Licence expressions such as ``(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND CC-BY-4.0``.

Dijkstra's shunting-yard algorithm puts them into postfix order, in which a stack evaluates them.
Neither step recurses, so brackets may nest to any depth.
"""

from collections.abc import Iterable

from zonelab.llm.license_catalog import (
    LINKING_EXCEPTIONS,
    LicenseTerms,
    get_license_terms,
)

# Operator precedence (higher binds tighter). Operators are uppercase and labels are lowercase.
PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
SYNTAX = {*PRECEDENCE, "(", ")"}


def to_postfix(tokens: Iterable[str]) -> list[str] | None:
    """Convert an infix expression to postfix, or return ``None`` if it is malformed.

    ``WITH`` must appear between a single license and a single exception.
    """
    output, operators, previous = [], [], "("
    for token in tokens:
        expects_operand = previous == "(" or previous in PRECEDENCE
        if expects_operand != (token == "(" or token not in SYNTAX):
            return None
        if (previous, token) in ((")", "WITH"), ("WITH", "(")) or operators[-1:] == [
            token
        ] == ["WITH"]:
            return None

        if token not in SYNTAX:
            output.append(token)
        elif token == "(":
            operators.append(token)
        else:
            while operators and PRECEDENCE.get(operators[-1], -1) >= PRECEDENCE.get(
                token, 0
            ):
                output.append(operators.pop())
            if token != ")":
                operators.append(token)
            elif operators:
                operators.pop()
            else:
                return None
        previous = token
    is_complete = output and previous not in PRECEDENCE and "(" not in operators
    return output + operators[::-1] if is_complete else None


def evaluate(postfix: Iterable[str]) -> LicenseTerms:
    """Return the least restrictive terms that satisfy a postfix expression.

    ``OR`` lets the user choose either operand, and ``AND`` requires both. ``WITH`` a linking
    exception relaxes copyleft to weak copyleft; any other exception leaves the terms unchanged.
    """
    stack: list[tuple[LicenseTerms, str]] = []
    for token in postfix:
        if token not in PRECEDENCE:
            stack.append((get_license_terms(token), token))
            continue
        (right, label), (left, _) = stack.pop(), stack.pop()
        if token == "WITH":
            relaxes_copyleft = (
                left == LicenseTerms.COPYLEFT and label in LINKING_EXCEPTIONS
            )
            stack.append(
                (LicenseTerms.WEAK_COPYLEFT if relaxes_copyleft else left, token)
            )
        else:
            stack.append(
                (min(left, right) if token == "OR" else max(left, right), token)
            )
    return stack[0][0]
