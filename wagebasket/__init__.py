"""wagebasket: food affordability analytics on Spark.

Builds a yearly panel of national food prices, industry wages and home-country
GDP from raw price observations, payroll reports and country indicators, and
answers questions about it: where wages fell, how much food a wage buys, which
foods rise slowest, when prices outgrew wages and how both follow GDP.
"""

__version__ = "0.1.0"
