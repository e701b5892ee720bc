"""landfall: a Spark batch and streaming toolkit for an arrivals warehouse.

Raw monthly arrival records, a city temperature history and a port-code listing
are cleaned into three dimension tables (immigration, temperature, airportcode),
joined into an arrivals fact table, loaded into Parquet warehouse tables and
checked for quality.  Everything is expressed with DataFrame operations so that
Catalyst and adaptive query execution plan the work.
"""

__version__ = "0.1.0"
