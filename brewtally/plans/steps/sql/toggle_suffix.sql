SELECT *, if(suffix(trimmed, '店'), left(trimmed, -1), trimmed || '店') AS toggled FROM trim_unicode
