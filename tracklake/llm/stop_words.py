"""Stop words expected in natural-language text."""

# The most common function words in English, German, French and Spanish.
_BY_LANGUAGE = {
    "en": "a an and are as at be by for from have in is it not of on that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au dans de des du en est et il la le les par pas pour que qui sur un une",
    "es": "a al con de del el en es la las lo los no para por que se su un una y",
}

STOP_WORDS = tuple(
    sorted({word for words in _BY_LANGUAGE.values() for word in words.split()})
)
