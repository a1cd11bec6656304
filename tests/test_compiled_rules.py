"""The cleaners' rules stay small enough for the JVM to compile, which is what makes them fast on many lines."""

import re

from fundlake.operators.nav import valid_nav_lines
from fundlake.sources.raw import read_raw

#: The JVM only interprets methods of more bytes than this.
LARGEST_COMPILED = 8000


def _largest_method(df, capsys):
    capsys.readouterr()
    df.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes
    return max(sizes)


def test_nav_rules_are_compiled(spark, sf001, capsys):
    assert _largest_method(valid_nav_lines(read_raw(spark, sf001, "nav_history")), capsys) <= LARGEST_COMPILED
