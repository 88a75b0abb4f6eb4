"""The analytics jobs, each a function from input tables to a result DataFrame.

Modules: ``names`` (name counts), ``people`` (people with locations),
``rides`` (cab-ride reports), ``profits`` (monthly profit logs),
``clicks`` (clickstream analytics), ``numbers`` (even/odd routing),
``seeds`` (count-to-ten iteration) and ``ticks`` (event-time window sums).
"""
