"""Lines that repeat all over a source go only where they are page furniture."""

from __future__ import annotations

import random

import pytest

from tablewash.llm import quality_rules


def made_up_pages(prose, copies):
    """Code, recipes, poems and articles by kind; only the articles carry a menu and a notice."""
    rng = random.Random(2)
    name = lambda: "".join(rng.choices("abcdefgh", k=7))
    pages = {"code": [], "recipe": [], "poem": [], "article": []}
    for _ in range(copies):
        body = "".join(f"def {name()}(x):\n    y = {name()}(x)\n    return y\n\n" for _ in range(12))
        pages["code"].append(f"import os\nimport sys\n\n{body}if __name__ == '__main__':\n    main()")
        pages["recipe"].append(f"{prose(4)}\nIngredients\n" + "".join(f"{prose(3)}\nSalt\n" for _ in range(8)) + f"Method\n{prose(40)}\nEnjoy your meal")
        pages["poem"].append("\n".join(f"{prose(7)}\n{prose(7)}\nAnd still the river runs" for _ in range(8)))
        pages["article"].append(f"Home | News | Contact\nSign in\n{prose(70)}\n{prose(30)}\nAll rights reserved")
    return pages


@pytest.mark.parametrize("copies", [30, 300])
def test_only_furniture_goes(corpus, prose, copies):
    pages = made_up_pages(prose, copies)
    texts = [t for held in pages.values() for t in held]
    after = {r.doc_id: r.text for r in quality_rules.good_documents(corpus(texts)).collect()}
    assert len(after) == len(texts)
    changed = [i for i, t in enumerate(texts) if after[i] != t]
    first = 3 * copies
    assert set(changed) <= set(range(first, 4 * copies)) and len(changed) >= copies - 3
    assert sum(after[i] == "\n".join(texts[i].split("\n")[2:4]) for i in changed) >= copies - 3


def test_pages_of_furniture_are_rejected(corpus, prose):
    menu = "\n".join(f"Our services in all regions {word}" for word in prose(12).split())
    kept = quality_rules.judge_documents(corpus([f"{menu}\n{prose(5)}" for _ in range(40)])).where("kept").count()
    assert kept <= 1


def test_a_stray_common_line_saves_no_furniture(corpus, prose):
    texts = [f"Home | News | Contact\nSign in\n{prose(60)}\nRead more below\n{prose(30)}\nAll rights reserved" for _ in range(40)]
    after = [r.text for r in quality_rules.good_documents(corpus(texts)).orderBy("doc_id").collect()]
    assert sum(a == "\n".join(t.split("\n")[2:5]) for a, t in zip(after, texts)) >= 37


def test_furniture_all_over_a_page_is_rejected(corpus, prose):
    menu = "\n".join(f"Our services in all regions {word}" for word in prose(4).split())
    pages = ["\n".join(f"{menu}\n{prose(5)}" for _ in range(6)) for _ in range(40)]
    assert quality_rules.judge_documents(corpus(pages), most_repeated=1).where("kept").count() <= 4
