from tapelens.cli import main

main()
