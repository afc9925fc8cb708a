"""Flight schedule analysis: changes, codeshares, peak periods, connections and traffic."""
