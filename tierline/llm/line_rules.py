"""Text statistics, and documents judged by the share of lines that are content.

A linear-chain conditional random field labels the lines of a text as content
or boilerplate: signs of each line count together with the labels of its
neighbours, and Viterbi decoding finds the best sequence. The field is trained
here on labelled texts of several kinds and languages. A document is kept if
enough of its words stand in content lines and it passes the plain statistics.

Defined results: a null text counts as empty; an empty text has no words, fails
the statistics and is not kept. Repeated rows are judged alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.llm.shared import WordHashes, few, mixed

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
WINDOW = 5
#: Fewest words of a document, and the largest percentage of them in repeated windows.
LEAST_WORDS, MOST_REPEATED = 10, 20
#: Least share of a kept document's words in content lines.
CONTENT_SHARE = 0.5

BOILERPLATE, CONTENT = 0, 1

_ends = re.compile(r"[.!?…。！？][\"')»”’\]]*\s*$")
#: Signs between the entries of a menu.
DIVIDERS = [" | ", " · ", " • ", " » ", " › "]
#: A list item, and a line of program text.
_item = re.compile(r"\s*(?:[-*•–+]|\(?[0-9]{1,3}[.)]|[a-z]\))\s+\S")
_code = re.compile(r"\s*(?:(?:def|class|for|if|elif|while|function|var|let|const|public|private|void|int)\b[^.!?]*[:;{)]\s*\Z|(?:else|try)\s*[:{]|return\b[^.!?]*\Z|[\w.\[\]]+\s*[-+*/:]?=\s*\S)")
#: Notices of web pages, in English, French, German, Spanish, Italian and Portuguese.
PHRASES = [
    "cookie", "copyright", "©", "rights reserved", "licensed under", "licenced under", "log in", "login", "sign in", "sign up", "subscribe", "newsletter",
    "click here", "share this", "share on", "privacy policy", "terms of use", "terms of service",
    "droits réservés", "mentions légales", "s'abonner", "cliquez ici", "politique de confidentialité",
    "rechte vorbehalten", "impressum", "datenschutz", "anmelden", "hier klicken",
    "derechos reservados", "aviso legal", "suscríbete", "haga clic", "política de privaci", "diritti riservati", "iscriviti", "direitos reservados",
]

#: Texts made up for training; lines that begin with "-" are boilerplate.
LABELLED = """
The river rose again last night and the lower road was closed by noon.
Nobody in the village remembers a spring as wet as this one, and the mill has been silent for weeks.
He waited.
When the water falls the bridge will have to be measured, and perhaps built anew.

-Home | News | Sport | Contact
-Log in
-Subscribe to our newsletter
A committee of nine met in the old hall to talk about the price of grain.
They could not agree on a figure, so the meeting was put off until the harvest is in.
-Share this on your favourite site
-Copyright 2019. All rights reserved.

-BUY NOW!! CHEAP!! BEST!! OFFER!! TODAY!!
-WIN!! WIN!! WIN!! CLICK!! HERE!!
-FREE!! SHIPPING!! ON!! ALL!! ORDERS!!

-data### set$$$ of%%% words*** with&&& signs### on$$$ each***
-more*** of&&& the### same$$$ kind%%% follows*** here&&&
-and### again$$$ until%%% it*** ends.&&&

-one*** long&&& line### that$$$ ends%%% as*** a&&& sentence### would$$$ do%%% it*** here.
-and&&& the### next$$$ one%%% with*** as&&& many### signs$$$ between%%% its.*** Words.

-Green | blue | grey | brown | white | black | amber | ivory | coral.
-Large | small | round | square | narrow | hollow | plain | striped.
-Oak | ash | elm | beech | maple | willow | cedar | spruce | larch.

-price | size | colour | stock
-12 | 40 | red | yes
-14 | 42 | blue | no
-name | street | town | code

-again again again again again again word word word word word word
-test test test test test test test test test test

Les enfants jouaient dans la cour quand la cloche a sonné.
Il faisait froid, mais personne ne voulait rentrer.
Une voix appela depuis la fenêtre du premier étage.

Der Zug fuhr mit einer Stunde Verspätung ab, weil ein Baum auf den Gleisen lag.
Im Wagen war es still.
Licensed readers may copy this chapter for their own use, as the foreword explains at length.
-This work is licensed under a public license.

A short note about the garden, written in haste
It was planted in May (after the last frost), and by July the beans stood 2 metres high.
The cost came to $40 in all, or 35 % less than the year before.
-Privacy policy
-Terms of use

How to plant a hedge
- dig a trench two spades deep
- soak the roots overnight
- set one plant every forty centimetres
- firm the soil with your heel
- water it well in the first summer

What you need for the soup:
1. four large onions
2. a spoon of butter
3. stock from the day before
4. old bread

Pour réparer la chaise
- enlever les vieux clous
- poncer les pieds
- coller le barreau et attendre une nuit

Was in den Rucksack gehört:
* eine warme Jacke
* Brot und Käse
* eine Karte der Gegend

Para el viaje
• dos mantas de lana
• una linterna con pilas nuevas
• agua para tres días

The lamp is out, the street is still,
The snow lies deep on roof and sill,
And no one walks the road tonight
But one old dog in borrowed light

Le vent se lève sur la plaine
Et porte au loin le bruit des pas
Je compte encore une semaine
Avant que tu ne viennes pas

Der Mond steht überm stillen Teich
Die Frösche rufen wie im Traum
Und alles wird dem andern gleich
Am Ufer unterm Weidenbaum

La noche guarda su secreto
detrás de un muro de jazmín
y el patio duerme, blanco y quieto,
como un barco que llega al fin

def area(width, height):
    if width < 0:
        return 0
    total = width * height
    return total

for (int i = 0; i < rows; i++) {
    sum += cells[i];
}
print(sum);

They had walked since dawn along the old
canal, and by the time the locks came into
sight neither of them wanted to speak about
the letter that lay folded in the younger
brother's coat.

On avait prévenu les voisins que le pont
serait fermé pendant tout l'hiver, mais
personne n'avait pensé aux enfants qui le
prenaient chaque matin pour aller à l'école.

Als die Tante endlich kam, war der Kuchen
schon aufgegessen und der Tee kalt, und so
setzte sie sich ans Fenster und erzählte von
der Reise.

El capitán miró el mapa otra vez y dijo que
no había ninguna isla en aquel lugar, aunque
todos la veían desde la cubierta.

-Home
-About us
-Products
-Contact
-Search
We moved the workshop to the other side of the river in spring.

-Accueil
-Qui sommes-nous
-Nos services
-Contact
-Mentions légales
-Tous droits réservés

-Startseite
-Über uns
-Leistungen
-Impressum
-Datenschutz
-Alle Rechte vorbehalten

-Inicio
-Quiénes somos
-Servicios
-Contacto
-Aviso legal
-Todos los derechos reservados

-Accueil | Actualités | Sport | Culture | Contact
-Startseite · Politik · Wirtschaft · Kultur · Wetter
-Inicio » Noticias » Deportes » Opinión
"""


SIGNS = 14


def signs(lines: list[str], words_by_line: list[list[str]]) -> np.ndarray:
    """Features of each line, 0 to 1; the first is always 1."""
    rows, seen = [], set()
    whole = "\n".join(lines)
    present, lower = [c for c in SYMBOLS if c in whole], whole.lower()
    phrases, dividers = [p for p in PHRASES if p in lower], [d for d in DIVIDERS if d in whole]
    for line, words in zip(lines, words_by_line, strict=True):
        n = max(1, len(words))
        marks = sum(map(line.count, present)) if present else 0
        item = _item.match(line) is not None
        code = not item and (line.endswith((";", "{", "}")) or _code.match(line) is not None)
        notices = sum(map(line.lower().count, phrases)) if phrases else 0
        rows.append((
            1.0, len(words) <= 3, 4 <= len(words) < 8, len(words) >= 8, _ends.search(line[-12:]) is not None,
            0.0 if code else min(1.0, 3 * marks / n), min(1.0, 2 * sum(map(line.count, dividers)) / n) if dividers else 0.0, min(1.0, line.count("!!") / n),
            len(line) > 6 and line.isupper(), 1 - len(set(words)) / n if n > 5 else 0.0,
            line in seen, min(1.0, 10 * notices / n), item, code,
        ))
        seen.add(line)
    return np.array(rows, dtype=float).reshape(len(rows), SIGNS)


def forward(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Log sums over all label sequences up to each line, by its label."""
    out = scores.copy()
    for i in range(1, len(out)):
        out[i] += np.logaddexp.reduce(out[i - 1][:, None] + moves, axis=0)
    return out


def train(labelled: str = LABELLED, steps: int = 600, rate: float = 1.0, l2: float = 0.0005) -> tuple[np.ndarray, np.ndarray]:
    """Line weights (by sign and label) and move weights (by label and next label), by gradient ascent."""
    texts = [t.splitlines() for t in labelled.strip().split("\n\n")]
    bare = [[x.removeprefix("-") for x in t] for t in texts]
    data = [(signs(b, [*map(str.split, b)]), np.array([not x.startswith("-") for x in t], dtype=int)) for b, t in zip(bare, texts, strict=True)]
    weights, moves = np.zeros((data[0][0].shape[1], 2)), np.zeros((2, 2))
    total = sum(len(y) for _, y in data)
    for _ in range(steps):
        slope, move_slope = -l2 * weights * total, -l2 * moves * total
        for x, y in data:
            scores = x @ weights
            ahead = forward(scores, moves)
            behind = forward(scores[::-1], moves.T)[::-1] - scores
            whole = np.logaddexp.reduce(ahead[-1])
            slope += x.T @ (np.eye(2)[y] - np.exp(ahead + behind - whole))
            for i in range(1, len(y)):
                move_slope[y[i - 1], y[i]] += 1
                move_slope -= np.exp(ahead[i - 1][:, None] + moves + (scores[i] + behind[i])[None, :] - whole)
        weights += rate * slope / total
        moves += rate * move_slope / total
    return weights, moves


def decoded(features: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> list[int]:
    """The likeliest sequence of CONTENT and BOILERPLATE (Viterbi)."""
    if not len(features):
        return []
    (bb, bc), (cb, cc) = moves.tolist()
    b, c, back = 0.0, 0.0, []
    for i, (own_b, own_c) in enumerate((features @ weights).tolist()):
        if i:
            from_b, from_c = (b + bb >= c + cb), (b + bc > c + cc)
            back.append((BOILERPLATE if from_b else CONTENT, BOILERPLATE if from_c else CONTENT))
            b, c = max(b + bb, c + cb), max(b + bc, c + cc)
        b, c = b + own_b, c + own_c
    path = [CONTENT if c >= b else BOILERPLATE]
    for step in reversed(back):
        path.append(step[path[-1]])
    return path[::-1]


def repeated_words(words: list[bytes], hashes: WordHashes) -> int:
    """Words that stand in a window of WINDOW words found twice or more in the text."""
    if len(words) <= WINDOW:
        return 0
    each = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    count = len(each) - WINDOW + 1
    run = each[:count].copy()
    for i in range(1, WINDOW):
        run = mixed(run, i) + each[i:count + i]
    codes, _ = pd.factorize(run)
    twice = (np.bincount(codes) > 1)[codes]
    change = np.zeros(len(each) + 1, dtype=np.int64)
    change[:count] += twice
    change[WINDOW:WINDOW + count] -= twice
    return int((np.cumsum(change) > 0).sum())


def judged(text: str, model: tuple[np.ndarray, np.ndarray], hashes: WordHashes) -> tuple:
    words = text.encode("utf-8", "replace").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    repeated = repeated_words(words, hashes)
    failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED * len(words)
    by_line = [*map(str.split, lines)]
    content = sum(len(w) for w, label in zip(by_line, decoded(signs(lines, by_line), *model), strict=True) if label == CONTENT)
    share = content / max(1, sum(map(len, by_line)))
    return (
        len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated,
        failed, not failed and share >= CONTENT_SHARE, share,
    )


FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"]


def quality_rules(text: Column) -> Column:
    """Struct of FIELDS for each text."""
    model = train()

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, content_share double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in few(batches):
            yield pd.DataFrame([judged("" if t is None else t, model, hashes) for t in texts], columns=FIELDS)

    return run(text)
