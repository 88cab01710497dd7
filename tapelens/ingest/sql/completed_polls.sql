SELECT *, [bar FOR bar IN history IF bar.volume > 0][-1] AS last_bar FROM quote_polls
