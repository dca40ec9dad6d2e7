"""Tests for the CLI and the standard report, using a dataset small enough to verify by hand."""

import pytest

from forumscope.cli import main
from tests.forums import QUESTION_HEADER

# Synthetic CSV exports. The last question row is intentionally truncated.
QUESTIONS = rf"""{QUESTION_HEADER}
10,1,2008-12-31T23:59:59Z,,50,How to use Java with java streams
20,2,2008-08-01T00:00:00Z,,7,C# or C++ for SQL?
30,,2013-01-01T03:04:05Z,,7,Python  lists - the basics
40,1,2013-06-15T03:30:00Z,2013-07-01T00:00:00Z,7,"Is \"vim\" faster, or emacs"
50,NA,2013-06-15T14:00:00Z,,-3,How to
60,3,2010-02-02T09:00:00Z,,0,c# java sql
70,3,2010-02
"""
TAGS = "Id,Tag\n10,java\n20,sql\n60,java\n60,java\n70,sql\n30,python\n"


@pytest.mark.usefixtures("spark")
def test_query_result_can_be_saved_and_shown(awkward_forum, tmp_path, capsys):
    for _ in range(2):
        main(
            [
                "query",
                "question_count",
                "--data",
                awkward_forum,
                "--output",
                str(tmp_path),
            ]
        )
    main(["show", str(tmp_path)])
    main(["sql", "--data", awkward_forum, "SELECT count(*) AS n FROM typed_questions"])
    assert capsys.readouterr().out.count("|343|") == 4
    main(["superseded", str(tmp_path)])
    assert capsys.readouterr().out.count("/write=1-") == 1


def test_list_command_prints_query_descriptions(capsys):
    main(["list"])
    assert "The 20 most used tags." in capsys.readouterr().out
