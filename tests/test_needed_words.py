"""Pages are searched by pattern only where the word that the pattern needs occurs, with the same result."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from bopages.functions import links as L
from bopages.functions import nodes as N

#: Made-up pieces of pages and of secrets; some letters are others that a regex ignoring case takes for i, k or s.
PIECES = [
    "<title>", "</title>", "<h1>", "</h1>", "Connexion", "CONNEX\u0131ON", "connex\u0130on", "Se connecter", "\u017fe connecter", "\n", " ", "=", ":", "'",
    '"', "name='username'", 'class="a LOGIN"', "Double session", "double \u017fe\u017f\u017fion", "deuxième session", "active", "fermer la session",
    "location", "de", "véhicule", "Type de vente", "LOCATION_SUBSCRIPTION", "<h5>Location de véhicule</h5>",
    "gmKey", "gm\u212aey", "access_token", "BOSESSID=", "BOSESS\u0130D=", "abc", "digiSuiteVars.websocketAuthToken", "Authorization", "Bearer x",
]


@pytest.fixture(scope="module")
def texts(spark):
    choose = random.Random(3)
    made = ["".join(choose.choices(PIECES, k=choose.randint(1, 12))) for _ in range(4000)]
    return spark.createDataFrame([(text,) for text in [None, "", *made]], "html string")


def test_an_element_is_looked_for_once():
    for column in (N.text(N.first(N.tag("h5"))), N.first_text(N.tag("h5"))):
        assert len(re.findall(r"\bfilter\(", str(column))) == 1


def test_a_link_is_lowered_once_for_each_question():
    for column in (L.link_type(F.col("url")), L.link_scope(F.col("url")), L.is_dangerous(F.col("url")), L.is_heavy(F.col("url"))):
        assert str(column).count("lower(") == 1
