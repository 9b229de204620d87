"""A small labelled table of personal data in context, filled in from patterns.

All names, numbers and secrets are made up. In a value, ``#`` stands for a digit,
``x`` for a lower-case hexadecimal digit and ``?`` for a letter or digit.
"""

from __future__ import annotations

import random

VALUES = {
    "phone": (
        "555 ####", "555-####", "(###) 555-####", "### 555 ####", "###-555-####", "## #### ####", "##-####-####", "0# ## ## ## ##",
        "0## #######", "0#### ######", "+1 (###) 555-####", "+## ## #### ####", "+##########",
    ),
    "card": ("4### #### #### ####", "5###-####-####-####", "4###############", "3##############"),
    "ip": ("1##.##.1##.##", "2##.1##.#.1##", "##.1##.##.#", "2001:db8:#:#:#:#:#:#", "2001:db8:85x3:0:0:8x2e:37#:73##"),
    "email": ("?????@example.com", "n?.##@mail#.example.com", "?????.???@example.org", "??????(at)example.com", "????? (at) example.net"),
    "secret": ("x" * 40, "x" * 40, "x" * 32, "?" * 24, "?" * 12),
    "name": (
        "Ana Torres", "Luis Peña", "Emma Stone", "Brown", "John Carter", "Carmen Vega", "Jonas Weber", "Claire Martin", "Klein", "Raúl Soto", "Novak",
    ),
}

TEMPLATES = (
    "phone: {phone}", "Phone {phone} after six.", "my phone number is {phone} and", "tel. {phone}", "Tel: {phone}", "Teléfono: {phone}", "teléfono {phone}",
    "Telefon: {phone}", "Fax: {phone}", "mobile: {phone}", "WhatsApp: {phone}", "call {phone} or {phone}", "Please call {name} at {phone} now",
    "card number: {card}", "my card is {card} and", "credit card {card} was", "tarjeta: {card}", "tarjeta {card}", "Visa {card}", "Carte: {card}", "Kreditkarte: {card}",
    "IP: {ip}", "IP address {ip}", "{ip}", "from {ip} and", "email: {email}", "{email}", "write to {email} for", "E-mail {email}", "Correo: {email}",
    'token = "{secret}"', 'TOKEN = "{secret}"', "token: {secret}", 'api_key = "{secret}"', 'secret = "{secret}"', 'password = "{secret}"', "password: {secret}",
    "Contraseña: {secret}", "Passwort: {secret}", "mot de passe: {secret}",
    "Mr {name}", "Mr. {name}", "Mrs {name}", "Dear Mrs. {name},", "Sr. {name}", "Sra. {name}", "Frau {name}", "Herr {name}",
    "my name is {name}.", "Name: {name}", "Nombre: {name}", "me llamo {name} y", "Ich heiße {name} und",
)

# Numbers and capitals that are nobody's.
PLAIN = (
    "################", "4###############", "and ################ of", "the ################, in", "order ################", "in 20##", "from ## to ###", "version #.#", "Version #.#.#", "CC BY-NC #.#.", "license, version #.", "on 20##-0#-1#",
    "page ###", "#,### people", "##:##", "## x ##", "###.##", "#.#.#.#", "a phone", "the card", "a token of", "the password", "the name", "an email", "IP", "at at at at",
    "THE STORE IS CLOSED", "The Roads Were Closed", "| ## | ### |", "size ##.#", "1##-2##", "lot ##########", "###############.", "## ## ## ## ##",
)

_SYLLABLES = ("the", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "at", "en", "es", "or", "ción", "que", "la", "sch", "ich", "eau", "ou", "é", "ü")


def labelled_contacts(n: int = 900, seed: int = 1) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """``n`` texts, each with the ``(kind, start, end)`` of its personal data; the last third has none."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        text, spans = _prose(draw), []
        pattern = TEMPLATES[i % len(TEMPLATES)] if 3 * i < 2 * n else draw.choice(PLAIN)
        for part in pattern.replace("}", "{").split("{"):
            if part in VALUES:
                value = draw.choice(VALUES[part])
                value = value if part == "name" else _filled(value, draw)
                spans.append((part, len(text), len(text) + len(value)))
                text += value
            else:
                text += _filled(part, draw) if not spans and part in PLAIN else part
        rows.append((text + draw.choice(("", "***", "!!")) + " " + _prose(draw), spans))
    return rows


def _filled(pattern: str, draw: random.Random) -> str:
    choices = {"#": "0123456789", "?": "abcdefghkmnprstuvwz23456789"}
    if "x" * 12 in pattern:
        choices["x"] = "0123456789abcdef"
    filled = "".join(draw.choice(choices.get(c, c)) for c in pattern)
    return filled.upper() if "x" in choices and draw.random() < 0.2 else filled


def _prose(draw: random.Random) -> str:
    """A few words of no language, some capitalised, repeated or with marks."""
    words = ["".join(draw.choices(_SYLLABLES, k=draw.randint(1, 4))) for _ in range(draw.randint(0, 7))]
    style = draw.random()
    if style < 0.1:
        words = [w.upper() for w in words]
    elif style < 0.2:
        words = [w + draw.choice(("***", "%%%", "&&&", "$$$", "###", " |")) for w in words]
    elif style < 0.3:
        words = words[:1] * draw.choice((2, 4, 8, 40))
    capitals = draw.choice((0, 0.2, 0.2, 0.2, 1))
    return "".join((w.capitalize() if draw.random() < capitals else w) + draw.choice((" ", " ", " ", ", ", ". ")) for w in words)
