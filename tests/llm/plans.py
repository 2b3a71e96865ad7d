"""Reading physical plans."""

import re


def get_executed_plan(frame) -> str:
    """The plan that ran, or else the one that would start."""
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(frame) -> int:
    return len(re.findall(r"(?<![a-z])Exchange ", get_executed_plan(frame)))


def uses_python_workers(frame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(frame)))
