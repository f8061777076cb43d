"""DataFrame -> DataFrame operators over polls, flights, messages and logs."""
