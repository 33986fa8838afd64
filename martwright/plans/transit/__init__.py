"""Service levels and network structure of a tram and bus timetable."""
