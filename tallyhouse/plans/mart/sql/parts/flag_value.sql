-- The flag in the text t.
MAP {
    'true': true, 't': true, 'yes': true, 'y': true, '1': true,
    'false': false, 'f': false, 'no': false, 'n': false, '0': false
}[lower(t)]
