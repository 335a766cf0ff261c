"""French stop words removed by the text cleaners.

The list is Spark's default French list (``StopWordsRemover``, 156 words) in
its own order, plus ``ils``, which the catalog's original cleaner also drops.
"""

# Spark's default French stop words, in the order Spark ships them.
SPARK_FRENCH_STOP_WORDS = (
    "au aux avec ce ces dans de des du elle en et eux il je la le les leur lui "
    "ma mais me même mes moi mon ne nos notre nous on ou par pas pour qu que "
    "qui sa se ses son sur ta te tes toi ton tu un une vos votre vous c d j l "
    "à m n s t y été étée étées étés étant étante étants étantes suis es est "
    "sommes êtes sont serai seras sera serons serez seront serais serait "
    "serions seriez seraient étais était étions étiez étaient fus fut fûmes "
    "fûtes furent sois soit soyons soyez soient fusse fusses fût fussions "
    "fussiez fussent ayant ayante ayantes ayants eu eue eues eus ai as avons "
    "avez ont aurai auras aura aurons aurez auront aurais aurait aurions "
    "auriez auraient avais avait avions aviez avaient eut eûmes eûtes eurent "
    "aie aies ait ayons ayez aient eusse eusses eût eussions eussiez eussent"
).split()

# Extra word dropped on top of Spark's list.
EXTRA_STOP_WORDS = ["ils"]

FRENCH_STOP_WORDS = tuple(SPARK_FRENCH_STOP_WORDS + EXTRA_STOP_WORDS)
