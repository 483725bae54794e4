"""The four amount bandings.  They differ on purpose at 5000 and on NULL.

=============  ==========  ============  ==============  ================
amount         lake band   macro band    model category  segment
=============  ==========  ============  ==============  ================
< 1000         bajo        BAJO          BAJO            BAJO (<1k)
1000 - <5000   medio       MEDIO         MEDIO           MEDIO (1k-5k)
= 5000         alto        ALTO          MEDIO           MEDIO (1k-5k)
>5000 - 20000  alto        ALTO          ALTO            ALTO (5k-20k)
> 20000        alto        ALTO          ALTO            MUY ALTO (>20k)
NULL           alto        ALTO          SIN_CLASIFICAR  MUY ALTO (>20k)
=============  ==========  ============  ==============  ================
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lake_band(amount: Column) -> Column:
    """Band stored in the lake: bajo / medio / alto (5000 and NULL are alto)."""
    return F.when(amount < 1000, "bajo").when(amount < 5000, "medio").otherwise("alto")


def macro_band(amount: Column) -> Column:
    """Reusable three-way band: BAJO / MEDIO / ALTO (5000 and NULL are ALTO)."""
    return F.when(amount < 1000, "BAJO").when(amount < 5000, "MEDIO").otherwise("ALTO")


def model_category(amount: Column) -> Column:
    """Silver model category: 5000 is MEDIO, NULL is SIN_CLASIFICAR."""
    return (F.when(amount.isNull(), "SIN_CLASIFICAR").when(amount < 1000, "BAJO")
            .when(amount <= 5000, "MEDIO").otherwise("ALTO"))


def segment(amount: Column) -> Column:
    """Four-way reporting segment; NULL falls into the top segment."""
    return (F.when(amount < 1000, "BAJO (<1k)").when(amount <= 5000, "MEDIO (1k-5k)")
            .when(amount <= 20000, "ALTO (5k-20k)").otherwise("MUY ALTO (>20k)"))
