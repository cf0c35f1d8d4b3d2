"""Reports on the star schema: rain impact on flights, airport and route performance, and precipitation patterns."""
