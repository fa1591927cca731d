"""Stop word lists for English, German, French and Spanish."""

# Articles and forms of "to be" and "to have", which are frequent in prose but rare in menus and captions.
ARTICLES_AND_AUXILIARIES = frozenset("""
    a an the am is are was were be been has have had
    der die das den dem des ein eine einen einem einer ist sind war waren hat haben wird werden
    le la les l un une du au est sont était ont
    el los las lo una del al es son era fue ha han
    """.split())

# Articles and auxiliaries, plus common prepositions, conjunctions and pronouns.
STOP_WORDS = ARTICLES_AND_AUXILIARIES | frozenset("""
    about after all also and as at but by can could do does for from he her his i if in into it its may more no not
    of on or our she so than that their them there these they this to we what when which who will with would you
    aber als auch auf aus bei dass durch er es für ich im mit nach nicht noch nur oder sich sie über um und von
    wenn wie wir zu zum zur
    à aux avec ce ces cette d dans de elle en et il ils je mais ne nous ou par pas plus pour qu que qui sa se ses
    sur vous
    como con esta este más o para pero por si sin sobre su sus y ya
    """.split())
